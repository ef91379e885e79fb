"""Business questions answered from the warehouse, and reporting transforms.

Period columns come from the integer date keys (yyyyMMdd) by arithmetic, so
a fact needs no calendar join to be grouped by month. Facts are aggregated by
their own keys first (client_key, route_key, date key) and only the small
aggregates are joined to dimensions or rolled up, which keeps the large
shuffles to one partial-aggregated exchange per query.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.functions.dates import date_key
from cargoscope.session import cut_lineage

AS_OF = dt.date(2026, 6, 1)


def year_of(key: str) -> Column:
    return F.floor(F.col(key) / 10000).cast("smallint")


def month_of(key: str) -> Column:
    return (F.floor(F.col(key) / 100) % 100).cast("smallint")


def day_of(key: str) -> Column:
    return (F.col(key) % 100).cast("smallint")


def quarter_of(key: str) -> Column:
    return F.floor((month_of(key) + 2) / 3).cast("smallint")


def _status(dwh: dict[str, DataFrame], domain: str, alias: str = "status_name") -> DataFrame:
    return F.broadcast(
        dwh["dim_status"].filter(F.col("domain") == domain).select("status_key", F.col("status_name").alias(alias))
    )


def _client_ids(dwh: dict[str, DataFrame]) -> DataFrame:
    return dwh["dim_client"].select("client_key", "client_id")


def on_time_delivery(dwh: dict[str, DataFrame], grace_days: int = 0) -> DataFrame:
    """On-time, late and unknown deliveries per month of scheduled date.

    Allowed days are ceil(estimated_hours / 24) + grace_days of the fact's
    route; a fact without a route or estimate counts as unknown.
    """
    f = dwh["fact_shipments"].filter(F.col("days_in_transit").isNotNull())
    routes = dwh["dim_route"].select(F.col("route_key").alias("_rk"), "estimated_hours")
    j = f.join(routes, f["route_key"] == routes["_rk"], "left")
    allowed = F.ceil(F.col("estimated_hours") / F.lit(24)) + F.lit(grace_days)
    known = F.col("route_key").isNotNull() & F.col("estimated_hours").isNotNull()
    return (
        j.groupBy(year_of("scheduled_date_key").alias("year"), month_of("scheduled_date_key").alias("month_num"))
        .agg(
            F.count_if(known & (F.col("days_in_transit") <= allowed)).alias("on_time"),
            F.count_if(known & (F.col("days_in_transit") > allowed)).alias("late"),
            F.count_if(~known).alias("unknown"),
        )
        .orderBy("year", "month_num")
    )


def transit_by_route(dwh: dict[str, DataFrame]) -> DataFrame:
    """Mean whole days in transit per route, over facts that have a transit time."""
    f = dwh["fact_shipments"].filter(F.col("days_in_transit").isNotNull() & F.col("route_key").isNotNull())
    return f.groupBy("route_key").agg(
        F.count(F.lit(1)).alias("measured"), F.avg(F.col("days_in_transit").cast("double")).alias("avg_days_in_transit")
    )


def transit_by_vehicle_type(dwh: dict[str, DataFrame]) -> DataFrame:
    """Mean whole days in transit per vehicle type; facts without a vehicle under NULL."""
    f = dwh["fact_shipments"].filter(F.col("days_in_transit").isNotNull())
    per_vehicle = f.groupBy("vehicle_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("days_in_transit").cast("bigint")).alias("_d")
    )
    vehicles = dwh["dim_vehicle"].select(F.col("vehicle_key").alias("_vk"), "vehicle_type_key")
    types = F.broadcast(dwh["dim_vehicle_type"].select("vehicle_type_key", "type_name"))
    j = per_vehicle.join(vehicles, per_vehicle["vehicle_key"] == vehicles["_vk"], "left").join(types, "vehicle_type_key", "left")
    return j.groupBy("type_name").agg(
        F.sum("_n").cast("bigint").alias("measured"), (F.sum("_d") / F.sum("_n")).cast("double").alias("avg_days_in_transit")
    )


def route_failure_rates(dwh: dict[str, DataFrame]) -> DataFrame:
    """Routes by the share of their shipment facts cancelled or returned."""
    f = dwh["fact_shipments"].filter(F.col("route_key").isNotNull()).join(_status(dwh, "shipment"), "status_key", "left")
    agg = f.groupBy("route_key").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("status_name") == "cancelled").alias("cancelled"),
        F.count_if(F.col("status_name") == "returned").alias("returned"),
    )
    n = F.col("shipments").cast("double")
    return agg.select(
        "route_key",
        "shipments",
        "cancelled",
        "returned",
        (F.col("cancelled") / n).alias("cancel_rate"),
        (F.col("returned") / n).alias("return_rate"),
        ((F.col("cancelled") + F.col("returned")) / n).alias("failure_rate"),
    ).orderBy(F.col("failure_rate").desc(), F.col("route_key"))


def shipment_volume_trend(dwh: dict[str, DataFrame]) -> DataFrame:
    """Shipments and weight per scheduled month, with the change from the previous month present.

    The window runs over the monthly aggregate (at most one row per calendar
    month), never over the fact itself.
    """
    f = dwh["fact_shipments"]
    monthly = f.groupBy(year_of("scheduled_date_key").alias("year"), month_of("scheduled_date_key").alias("month_num")).agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("total_weight_kg").cast("decimal(38,2)").alias("total_weight_kg")
    )
    w = Window.orderBy("year", "month_num")
    return monthly.select(
        "year",
        "month_num",
        "shipments",
        "total_weight_kg",
        (F.col("shipments") - F.lag("shipments").over(w)).alias("shipments_change"),
        (F.col("total_weight_kg") - F.lag("total_weight_kg").over(w)).cast("decimal(38,2)").alias("weight_change"),
    ).orderBy("year", "month_num")


def top_clients_by_value(dwh: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """Clients with the most shipment facts, with their declared cargo value."""
    per_key = dwh["fact_shipments"].groupBy("client_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("declared_value_total").alias("_v")
    )
    j = per_key.join(_client_ids(dwh), "client_key")
    return (
        j.groupBy("client_id")
        .agg(F.sum("_n").cast("bigint").alias("shipments"), F.sum("_v").cast("decimal(38,2)").alias("declared_value"))
        .orderBy(F.col("shipments").desc(), F.col("declared_value").desc_nulls_last(), F.col("client_id"))
        .limit(n)
    )


def clients_most_overdue(dwh: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """Clients with the most invoice facts in stored status overdue."""
    f = dwh["fact_invoices"].join(_status(dwh, "invoice"), "status_key").filter(F.col("status_name") == "overdue")
    per_key = f.groupBy("client_key").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_a"))
    j = per_key.join(_client_ids(dwh), "client_key")
    return (
        j.groupBy("client_id")
        .agg(F.sum("_n").cast("bigint").alias("overdue_invoices"), F.sum("_a").cast("decimal(38,2)").alias("overdue_amount"))
        .orderBy(F.col("overdue_invoices").desc(), F.col("client_id"))
        .limit(n)
    )


_LEVELS_YQM = {0: "month", 1: "quarter", 3: "year", 7: "total"}


def _level(gid: Column, levels: dict[int, str]) -> Column:
    expr = None
    for k, v in levels.items():
        expr = F.when(gid == k, F.lit(v)) if expr is None else expr.when(gid == k, F.lit(v))
    return expr


def revenue_by_period(dwh: dict[str, DataFrame]) -> DataFrame:
    """Invoiced amount by issue month, quarter and year, with subtotals and a grand total."""
    daily = dwh["fact_invoices"].groupBy("issued_date_key").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_a"))
    d = daily.select(
        year_of("issued_date_key").alias("year"),
        quarter_of("issued_date_key").alias("quarter"),
        month_of("issued_date_key").alias("month_num"),
        "_n",
        "_a",
    )
    r = d.rollup("year", "quarter", "month_num").agg(
        F.grouping_id().alias("_gid"), F.sum("_n").cast("bigint").alias("invoices"), F.sum("_a").cast("decimal(38,2)").alias("amount")
    )
    return r.select(_level(F.col("_gid"), _LEVELS_YQM).alias("level"), "year", "quarter", "month_num", "invoices", "amount")


def days_to_pay_by_client(dwh: dict[str, DataFrame]) -> DataFrame:
    """Paid invoice facts and their mean days to pay per client."""
    f = dwh["fact_invoices"].filter(F.col("days_to_pay").isNotNull())
    per_key = f.groupBy("client_key").agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("days_to_pay").cast("bigint")).alias("_d"))
    j = per_key.join(_client_ids(dwh), "client_key")
    return j.groupBy("client_id").agg(
        F.sum("_n").cast("bigint").alias("paid_invoices"), (F.sum("_d") / F.sum("_n")).cast("double").alias("avg_days_to_pay")
    )


def days_to_pay_by_status(dwh: dict[str, DataFrame]) -> DataFrame:
    """Invoice facts, paid ones and mean days to pay per stored invoice status."""
    f = dwh["fact_invoices"].join(_status(dwh, "invoice"), "status_key")
    return f.groupBy("status_name").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count("days_to_pay").alias("paid_invoices"),
        F.avg(F.col("days_to_pay").cast("double")).alias("avg_days_to_pay"),
    )


def overdue_outstanding(dwh: dict[str, DataFrame], as_of: dt.date = AS_OF) -> DataFrame:
    """Count, amount and clients of unpaid or overdue invoice facts due before as_of."""
    f = (
        dwh["fact_invoices"]
        .filter(F.col("due_date_key") < F.lit(int(as_of.strftime("%Y%m%d"))))
        .join(_status(dwh, "invoice"), "status_key")
        .filter(F.col("status_name").isin("unpaid", "overdue"))
    )
    j = f.join(_client_ids(dwh), "client_key", "left")
    return j.agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
        F.count_distinct("client_id").alias("clients"),
    )


def overdue_by_shipment_profile(dwh: dict[str, DataFrame]) -> DataFrame:
    """Overdue rate of invoice facts by the status of their shipment's fact."""
    inv = (
        dwh["fact_invoices"]
        .join(_status(dwh, "invoice", "invoice_status"), "status_key")
        .groupBy("shipment_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("invoice_status") == "overdue").alias("_o"))
    )
    ships = dwh["fact_shipments"].select("shipment_id", "status_key").join(_status(dwh, "shipment", "shipment_status"), "status_key")
    j = inv.join(ships, "shipment_id")
    g = j.groupBy("shipment_status").agg(F.sum("_n").cast("bigint").alias("invoices"), F.sum("_o").cast("bigint").alias("overdue"))
    return g.withColumn("overdue_rate", F.col("overdue") / F.col("invoices").cast("double"))


def overdue_by_route_and_vehicle_type(dwh: dict[str, DataFrame]) -> DataFrame:
    """Overdue rate of invoice facts by their shipment's route and vehicle type: each pair, each alone, and all.

    Invoices are counted per shipment, then per route and vehicle, before
    vehicle types are joined and the levels are rolled up.
    """
    inv = (
        dwh["fact_invoices"]
        .join(_status(dwh, "invoice", "invoice_status"), "status_key")
        .groupBy("shipment_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("invoice_status") == "overdue").alias("_o"))
    )
    ships = dwh["fact_shipments"].select("shipment_id", "route_key", "vehicle_key")
    per_vehicle = inv.join(ships, "shipment_id").groupBy("route_key", "vehicle_key").agg(F.sum("_n").alias("_n"), F.sum("_o").alias("_o"))
    types = F.broadcast(dwh["dim_vehicle_type"].select("vehicle_type_key", "type_name"))
    vehicles = dwh["dim_vehicle"].join(types, "vehicle_type_key").groupBy("vehicle_key").agg(F.min("type_name").alias("vehicle_type"))
    rolled = per_vehicle.join(vehicles, "vehicle_key", "left").cube("route_key", "vehicle_type")
    level = F.element_at(F.array(*[F.lit(x) for x in ("route_and_type", "route", "vehicle_type", "all")]), F.col("_level").cast("int") + 1)
    g = rolled.agg(F.grouping_id().alias("_level"), F.sum("_n").alias("invoices"), F.sum("_o").alias("overdue"))
    return g.select(level.alias("level"), "route_key", "vehicle_type", "invoices", "overdue", (F.col("overdue") / F.col("invoices")).alias("overdue_rate"))


def geography_uppercase(dwh: dict[str, DataFrame]) -> DataFrame:
    """Geography with city names upper-cased by full Unicode rules; rows are not merged."""
    return dwh["dim_geography"].select("geography_key", F.upper("city").alias("city"), "country")


OVERDUE_BOUNDS = (30, 60, 90)


def overdue_band(days: Column, bounds: Sequence[int] = OVERDUE_BOUNDS) -> Column:
    """Ageing band of a days-overdue value, named by its first and last day; 0 or NULL is not overdue."""
    band = F.when(days.isNull() | (days <= 0), F.lit("not_overdue"))
    for below, last in zip((0, *bounds), bounds, strict=False):
        band = band.when(days <= last, F.lit(f"{below + 1}-{last}"))
    return band.otherwise(F.lit(f"over_{bounds[-1]}"))


def overdue_category(dwh: dict[str, DataFrame], bounds: Sequence[int] = OVERDUE_BOUNDS) -> DataFrame:
    """Each invoice fact with its ageing band."""
    return dwh["fact_invoices"].select("invoice_id", "days_overdue", overdue_band(F.col("days_overdue"), bounds).alias("overdue_category"))


def overdue_ageing_summary(dwh: dict[str, DataFrame], bounds: Sequence[int] = OVERDUE_BOUNDS) -> DataFrame:
    """Invoice count, amount and distinct clients per ageing band."""
    f = dwh["fact_invoices"].withColumn("overdue_category", overdue_band(F.col("days_overdue"), bounds))
    j = f.join(_client_ids(dwh), "client_key", "left")
    return j.groupBy("overdue_category").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
        F.count_distinct("client_id").alias("clients"),
    )


def geography_hierarchy(dwh: dict[str, DataFrame]) -> DataFrame:
    """Shipment facts by client country and city, with country subtotals and a grand total."""
    per_key = dwh["fact_shipments"].groupBy("client_key").agg(F.count(F.lit(1)).alias("_n"))
    geo = dwh["dim_geography"].select("geography_key", "country", "city")
    j = per_key.join(dwh["dim_client"].select("client_key", "geography_key"), "client_key").join(geo, "geography_key")
    r = j.rollup("country", "city").agg(F.grouping_id().alias("_gid"), F.sum("_n").cast("bigint").alias("shipments"))
    return r.select(_level(F.col("_gid"), {0: "city", 1: "country", 3: "total"}).alias("level"), "country", "city", "shipments")


def calendar_hierarchy(dwh: dict[str, DataFrame]) -> DataFrame:
    """Shipment facts by scheduled year, quarter, month and day, with subtotals."""
    daily = dwh["fact_shipments"].groupBy("scheduled_date_key").agg(F.count(F.lit(1)).alias("_n"))
    d = daily.select(
        year_of("scheduled_date_key").alias("year"),
        quarter_of("scheduled_date_key").alias("quarter"),
        month_of("scheduled_date_key").alias("month_num"),
        day_of("scheduled_date_key").alias("day_of_month"),
        "_n",
    )
    r = d.rollup("year", "quarter", "month_num", "day_of_month").agg(
        F.grouping_id().alias("_gid"), F.sum("_n").cast("bigint").alias("shipments")
    )
    levels = {0: "day", 1: "month", 3: "quarter", 7: "year", 15: "total"}
    return r.select(_level(F.col("_gid"), levels).alias("level"), "year", "quarter", "month_num", "day_of_month", "shipments")


def approx_distinct_shipments_per_employee(events: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Events and an HyperLogLog++ estimate of distinct shipments per employee.

    The sketch is merged map-side, so the busiest employee costs one sketch
    per task rather than one row per distinct shipment in a single task.
    """
    return (
        events.filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("shipment_id", relative_sd).alias("shipments_approx"))
    )


def approx_transit_quantiles_by_route(dwh: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of whole days in transit per route, from a quantile sketch."""
    f = dwh["fact_shipments"].filter(F.col("route_key").isNotNull() & F.col("days_in_transit").isNotNull())
    q = f.groupBy("route_key").agg(
        F.count(F.lit(1)).alias("measured"),
        F.percentile_approx("days_in_transit", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "route_key", "measured", F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days")
    )


#: Columns that name a period of each grain.
_PERIODS = {"month": ["year", "month_num"], "quarter": ["year", "quarter"], "year": ["year"]}


def client_frequency_history(facts: DataFrame, dim_client: DataFrame, history: DataFrame, grain: str = "month") -> DataFrame:
    """Shipments per client, period and client version, with the change from the client's previous period.

    `grain` is month, quarter or year; periods without shipments don't count.

    A shipment belongs to the version of its client whose [valid_from,
    valid_to) holds its scheduled date; version 1 also covers earlier dates.
    Facts are first counted per (client, day); the version is then attached
    as an as-of lookup: version starts and days are merged in date order per
    client and each day takes the latest version started on or before it.
    That touches each day once and never pairs days with versions.
    """
    day = F.to_date(F.col("scheduled_date_key").cast("string"), "yyyyMMdd")
    daily = (
        facts.join(dim_client.select("client_key", "client_id"), "client_key")
        .groupBy("client_id", day.alias("d"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    starts = history.select(
        "client_id",
        F.when(F.col("scd_version") != 1, F.col("valid_from")).alias("d"),
        F.col("scd_version").alias("_v"),
    )
    starts = starts.groupBy("client_id", "d").agg(F.max("_v").alias("_v"))  # the calendar bounds a client's rows
    merged = daily.select("client_id", "d", "_n", F.lit(None).cast("int").alias("_v"), F.lit(1).alias("_kind")).unionByName(
        starts.select("client_id", "d", F.lit(None).cast("bigint").alias("_n"), "_v", F.lit(0).alias("_kind"))
    )
    w = Window.partitionBy("client_id").orderBy(F.col("d").asc_nulls_first(), "_kind", "_v").rowsBetween(
        Window.unboundedPreceding, 0
    )
    attributed = merged.withColumn("scd_version", F.last("_v", ignorenulls=True).over(w)).filter(F.col("_kind") == 1)
    attributed = attributed.withColumn("scd_version", F.coalesce(F.col("scd_version"), F.lit(1)))
    parts = {"year": F.year("d"), "quarter": F.quarter("d"), "month_num": F.month("d")}
    period = _PERIODS[grain]
    per_version = attributed.groupBy("client_id", *[parts[p].cast("smallint").alias(p) for p in period], "scd_version").agg(
        F.sum("_n").cast("bigint").alias("shipments")
    )
    totals = per_version.groupBy("client_id", *period).agg(F.sum("shipments").alias("_total"))
    totals = totals.withColumn("prev_shipments", F.lag("_total").over(Window.partitionBy("client_id").orderBy(*period)))
    return per_version.join(totals, ["client_id", *period]).select(
        "client_id",
        *period,
        F.col("scd_version").cast("int").alias("scd_version"),
        "shipments",
        F.col("prev_shipments").cast("bigint").alias("prev_shipments"),
        (F.col("_total") - F.col("prev_shipments")).cast("bigint").alias("change"),
    )


def late_event_report(events: DataFrame, ranges: int | None = None) -> DataFrame:
    """Events that arrived after a younger event, per day of occurrence and employee.

    Arrival order is event_id order. An event is late when its occurred_at is
    before the latest occurred_at among events that arrived earlier; its delay
    is the difference. The running maximum in arrival order is computed in
    parallel: events are range-partitioned by event_id, each range takes the
    maximum of all earlier ranges (a small aggregate, one row per range) and
    adds its own running maximum, so no step orders the whole table in one
    task. Repeated event rows count once.
    """
    spark = events.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ev = events.dropDuplicates(["event_id"]).select("event_id", "employee_id", "occurred_at")
    ranged = cut_lineage(ev.repartitionByRange(n, "event_id").withColumn("_range", F.spark_partition_id()))
    per_range = ranged.groupBy("_range").agg(F.max("occurred_at").alias("_range_max"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select("_range", F.max("_range_max").over(before).alias("_carried"))
    inside = Window.partitionBy("_range").orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.max("occurred_at").over(inside), F.col("_carried"))
    j = ranged.join(F.broadcast(carried), "_range").withColumn("_prior", prior)
    late = j.filter(F.col("occurred_at") < F.col("_prior")).withColumn(
        "_delay_h", F.timestamp_diff("MICROSECOND", F.col("occurred_at"), F.col("_prior")) / F.lit(3.6e9)
    )
    return late.groupBy(F.to_date("occurred_at").alias("day"), "employee_id").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.avg("_delay_h").alias("avg_delay_hours"),
        F.max("_delay_h").alias("max_delay_hours"),
    )


def warehouse_stock_levels(inventory: DataFrame) -> DataFrame:
    """Items on hand per warehouse at the end of each day on which stock changed.

    Each inventory row adds one item on the day it was stored and removes it
    on the day it was removed; a row removed before it was stored never
    counts. Daily changes are summed per warehouse first, so the running
    total runs over at most one row per warehouse and day.
    """
    valid = inventory.filter(F.col("removed_at").isNull() | (F.col("removed_at") >= F.col("stored_at")))
    moves = valid.select("warehouse_id", F.to_date("stored_at").alias("day"), F.lit(1).alias("_in"), F.lit(0).alias("_out")).unionByName(
        valid.filter(F.col("removed_at").isNotNull()).select(
            "warehouse_id", F.to_date("removed_at").alias("day"), F.lit(0).alias("_in"), F.lit(1).alias("_out")
        )
    )
    daily = moves.groupBy("warehouse_id", "day").agg(F.sum("_in").alias("received"), F.sum("_out").alias("removed"))
    w = Window.partitionBy("warehouse_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "warehouse_id",
        "day",
        F.col("received").cast("bigint").alias("received"),
        F.col("removed").cast("bigint").alias("removed"),
        F.sum(F.col("received") - F.col("removed")).over(w).cast("bigint").alias("on_hand"),
    )
