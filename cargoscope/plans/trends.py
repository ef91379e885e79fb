"""Reports on how shipments, clients, balances and delivery stages develop over time.

Facts are first summed by day or month. The calendar bounds what is left for a
client, so the windows that compare periods stay small however many shipments
a client has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.operators.keys import assign_surrogate_keys
from cargoscope.plans.analytics import day_of, month_of, year_of

GRAINS = ("month", "quarter", "year")
_MONEY = "decimal(38,2)"


def _with_periods(df: DataFrame, date_key: str) -> DataFrame:
    """Each row once per grain, with `grain` and the first day of its period."""
    day = F.make_date(year_of(date_key), month_of(date_key), day_of(date_key))
    grains = df.withColumn("_day", day).withColumn("grain", F.explode(F.array(*[F.lit(g) for g in GRAINS])))
    return grains.withColumn("period_start", F.expr("cast(trunc(_day, grain) as date)")).drop("_day")


def delivery_scorecard(dwh: dict[str, DataFrame], grace_days: int = 0) -> DataFrame:
    """Shipments, weight and punctuality per month, quarter and year, with the change from the period before.

    A delivery is on time within ceil(estimated_hours / 24) + grace_days days,
    and unknown without a route or estimate. Shipments without a transit time
    are in none of the three counts.
    """
    routes = dwh["dim_route"].select("route_key", "estimated_hours")
    facts = dwh["fact_shipments"].join(routes, "route_key", "left")
    days, allowed = F.col("days_in_transit"), F.ceil(F.col("estimated_hours") / 24) + grace_days
    daily = facts.groupBy("scheduled_date_key").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("total_weight_kg").alias("total_weight_kg"),
        F.count_if(days <= allowed).alias("on_time"),
        F.count_if(days > allowed).alias("late"),
        F.count_if(days.isNotNull() & allowed.isNull()).alias("unknown"),
    )
    counts = ["on_time", "late", "unknown"]
    periods = _with_periods(daily, "scheduled_date_key").groupBy("grain", "period_start").agg(
        F.sum("shipments").alias("shipments"),
        F.sum("total_weight_kg").cast(_MONEY).alias("total_weight_kg"),
        *[F.sum(c).alias(c) for c in counts],
    )
    before = Window.partitionBy("grain").orderBy("period_start")
    change = lambda c: F.col(c) - F.lag(c).over(before)
    return periods.select(
        "grain", "period_start", "shipments", "total_weight_kg", *counts,
        change("shipments").alias("shipments_change"), change("total_weight_kg").cast(_MONEY).alias("weight_change"),
    )


def client_retention_by_period(dwh: dict[str, DataFrame]) -> DataFrame:
    """Clients that are active, new, regained and lost per month, quarter and year.

    Each client's active periods are numbered among the periods with any
    shipments: a gap in its numbers means that it was lost and regained.
    """
    clients = dwh["dim_client"].select("client_key", "client_id")
    days = dwh["fact_shipments"].select("client_key", "scheduled_date_key").distinct().join(clients, "client_key")
    active = _with_periods(days, "scheduled_date_key").select("client_id", "grain", "period_start").distinct()
    by_grain = Window.partitionBy("grain").orderBy("period_start")
    periods = active.select("grain", "period_start").distinct().withColumn("_n", F.row_number().over(by_grain))
    own = Window.partitionBy("client_id", "grain").orderBy("_n")
    last, following = F.lag("_n").over(own), F.lead("_n").over(own)
    # the calendar bounds the periods
    moves = active.join(F.broadcast(periods), ["grain", "period_start"]).select("grain", "period_start", "_n", last.alias("_last"), following.alias("_next"))
    totals = moves.groupBy("grain", "period_start").agg(
        F.count(F.lit(1)).alias("active_clients"),
        F.count_if(F.col("_last").isNull()).alias("new_clients"),
        F.count_if(F.col("_last") < F.col("_n") - 1).alias("regained_clients"),
        F.count_if(F.col("_next").isNull() | (F.col("_next") > F.col("_n") + 1)).alias("_leaving"),
    )
    lost = F.lag("_leaving", 1, 0).over(by_grain)
    return totals.select("grain", "period_start", "active_clients", "new_clients", "regained_clients", lost.alias("lost_clients"))


def client_balances_by_month(invoices: DataFrame, home_currency: str = "KZT") -> DataFrame:
    """What each client owes by currency and month: opening balance, invoiced, paid and closing balance.

    An invoice counts in its month of issue and is taken off in its month of
    payment. Cancelled invoices are left out. Months without either have no row.
    """
    nothing = F.lit(0).cast("decimal(12,2)")
    entry = lambda day, invoiced, paid: F.struct(F.expr(f"cast(trunc({day}, 'month') as date)").alias("month"), invoiced.alias("invoiced"), paid.alias("paid"))
    entries = F.array(entry("issued_at", F.col("amount"), nothing), entry("paid_at", nothing, F.col("amount")))
    currency = F.upper(F.trim(F.coalesce("currency", F.lit(home_currency))))
    moves = invoices.where("not status <=> 'cancelled'").select("client_id", currency.alias("currency"), F.inline(entries)).where("month is not null")
    monthly = moves.groupBy("client_id", "currency", "month").agg(F.sum("invoiced").cast(_MONEY).alias("invoiced"), F.sum("paid").cast(_MONEY).alias("paid"))
    so_far = Window.partitionBy("client_id", "currency").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    balances = monthly.withColumn("closing_balance", F.sum(F.col("invoiced") - F.col("paid")).over(so_far).cast(_MONEY))
    opening = (F.col("closing_balance") - F.col("invoiced") + F.col("paid")).cast(_MONEY)
    return balances.select("client_id", "currency", "month", opening.alias("opening_balance"), "invoiced", "paid", "closing_balance")


def delivery_stage_times(events: DataFrame) -> DataFrame:
    """Hours between consecutive events of a shipment, per pair of event types: steps, average, median and maximum.

    Repeated event rows count once; they are neighbours in the shipment's own
    order, so one shuffle serves both. The median is exact: steps are ranked in
    a distributed order, and the middle ones of each pair are looked up there.
    """
    in_time = Window.partitionBy("shipment_id").orderBy("occurred_at", "event_id")
    repeated = F.lag("event_id").over(in_time) == F.col("event_id")
    once = events.select("shipment_id", "event_id", "event_type", "occurred_at", repeated.alias("_repeated")).where("not coalesce(_repeated, false)")
    following = F.lead(F.struct("event_type", "occurred_at")).over(in_time)
    steps = once.withColumn("_next", following).where("_next is not null").select(
        F.col("event_type").alias("from_event"),
        F.col("_next.event_type").alias("to_event"),
        (F.timestamp_diff("MICROSECOND", F.col("occurred_at"), F.col("_next.occurred_at")) / F.lit(3.6e9)).alias("_hours"),
    )
    pair = ["from_event", "to_event"]
    ranked = assign_surrogate_keys(steps, [*pair, "_hours"], "_rank")
    totals = ranked.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("steps"), F.avg("_hours").alias("avg_hours"), F.max("_hours").alias("max_hours"), F.min("_rank").alias("_first")
    )
    middle = F.array_distinct(F.array(F.expr("_first + (steps - 1) div 2"), F.expr("_first + steps div 2")))
    medians = ranked.select("_rank", "_hours").join(totals.select(*pair, F.explode(middle).alias("_rank")), "_rank")
    medians = medians.groupBy(*[F.col(c).alias(f"_{c}") for c in pair]).agg(F.avg("_hours").alias("median_hours"))
    same = totals["from_event"].eqNullSafe(medians["_from_event"]) & totals["to_event"].eqNullSafe(medians["_to_event"])
    return totals.join(medians, same).select(*pair, "steps", "avg_hours", "median_hours", "max_hours")
