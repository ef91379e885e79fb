"""The six standing reports: three over operational tables, three over the warehouse.

Every report aggregates each large input by its grouping key *before* joining
(map-side partial aggregation, then one shuffle of small partial results), so
the joins see one row per client, route or employee instead of one per
shipment or event. Where the original reports multiply totals through a
fan-out join, the multiplied figures are computed from per-key aggregates in
closed form; the row product is never built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.functions.dates import MICROS_PER_DAY, fractional_days
from cargoscope.functions.numeric import exact_avg, percent, round_half_up, round_ratio

AS_OF = dt.date(2026, 6, 1)


def top_clients(src: dict[str, DataFrame], n: int = 10, fan_out: bool = True) -> DataFrame:
    """Clients with the most shipments, with weight and invoiced totals.

    With fan_out=True the figures are those of joining every account row to
    every shipment of its client and to the client's invoice total: a group
    with r account rows and S shipments counts r*S shipments and an invoiced
    total of r*S*inv. With fan_out=False each shipment and invoice counts once
    per client, and the name and city come from the latest account version.
    """
    ships = src["shipments"].groupBy("client_id").agg(
        F.count(F.lit(1)).alias("_s"),
        F.sum("total_weight_kg").alias("_w"),
        F.count("total_weight_kg").alias("_wn"),
    )
    inv = src["invoices"].groupBy("client_id").agg(F.sum("amount").alias("_inv"))
    if fan_out:
        accounts = src["client_accounts"].groupBy("client_id", "company_name", "city").agg(F.count(F.lit(1)).alias("_r"))
        mult = F.col("_r")
    else:
        accounts = src["client_accounts"].groupBy("client_id").agg(
            F.max(F.struct("version", "company_name", "city")).alias("_latest")
        ).select("client_id", "_latest.company_name", "_latest.city")
        mult = F.lit(1)
    joined = accounts.join(ships, "client_id").join(inv, "client_id", "left")
    out = joined.select(
        "client_id",
        "company_name",
        "city",
        (mult * F.col("_s")).cast("bigint").alias("total_shipments"),
        (mult * F.col("_w")).cast("decimal(38,2)").alias("total_weight_kg"),
        (mult * F.col("_s") * F.col("_inv") if fan_out else F.col("_inv")).cast("decimal(38,2)").alias("total_invoiced_kzt"),
        round_ratio(F.col("_w"), F.col("_wn"), 2, 14).alias("avg_weight_per_shipment"),
    )
    order = [F.col("total_shipments").desc(), F.col("client_id").asc()]
    if fan_out:
        order += [F.col("company_name").asc_nulls_first(), F.col("city").asc_nulls_first()]
    return out.orderBy(*order).limit(n)


def route_performance(src: dict[str, DataFrame]) -> DataFrame:
    """Every route, used or not, with outcome counts and fractional days in transit."""
    s = src["shipments"].filter(F.col("route_id").isNotNull())
    micros = fractional_days(F.col("delivered_at"), F.col("scheduled_date"))
    agg = s.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(F.col("status") == "delivered").alias("delivered"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        F.count_if(F.col("status") == "returned").alias("returned"),
        F.sum(micros).alias("_micros"),
        F.count("delivered_at").alias("_dn"),
    )
    r = src["routes"].join(agg, "route_id", "left")
    total = F.coalesce(F.col("total_shipments"), F.lit(0)).cast("bigint")
    return r.select(
        "route_id",
        F.col("name").alias("route_name"),
        "origin_city",
        "dest_city",
        "distance_km",
        total.alias("total_shipments"),
        F.coalesce(F.col("delivered"), F.lit(0)).cast("bigint").alias("delivered"),
        F.coalesce(F.col("cancelled"), F.lit(0)).cast("bigint").alias("cancelled"),
        F.coalesce(F.col("returned"), F.lit(0)).cast("bigint").alias("returned"),
        percent(F.coalesce(F.col("delivered"), F.lit(0)), total).alias("delivery_rate_pct"),
        round_ratio(F.col("_micros"), F.col("_dn") * F.lit(MICROS_PER_DAY), 1, 10).alias("avg_days_in_transit"),
    ).orderBy(F.col("total_shipments").desc(), F.col("route_id"))


def employee_workload(src: dict[str, DataFrame], n: int = 20) -> DataFrame:
    """Employees with the most delivery events; events are aggregated per employee before the join."""
    ev = src["delivery_events"].filter(F.col("employee_id").isNotNull())
    agg = ev.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("shipment_id").alias("distinct_shipments"),
        F.count_if(F.col("event_type") == "delivered").alias("deliveries_completed"),
        F.count_if(F.col("event_type") == "failed_attempt").alias("failed_attempts"),
        F.min("occurred_at").alias("_first"),
        F.max("occurred_at").alias("_last"),
    )
    emp = src["employees"].select("employee_id", "first_name", "last_name", "role")
    return (
        agg.join(emp, "employee_id")
        .select(
            "employee_id",
            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
            "role",
            "total_events",
            "distinct_shipments",
            "deliveries_completed",
            "failed_attempts",
            F.to_date("_first").alias("first_event_date"),
            F.to_date("_last").alias("last_event_date"),
        )
        .orderBy(F.col("total_events").desc(), F.col("employee_id"))
        .limit(n)
    )


def monthly_revenue(dwh: dict[str, DataFrame], as_of: dt.date = AS_OF) -> DataFrame:
    """Invoices per issue month from year(as_of) - 2 on, with no upper bound.

    The year bound is applied to the fact's date key as well, so it is pushed
    into the Parquet scan; calendar and status are broadcast (fixed sizes).
    """
    first_year = as_of.year - 2
    facts = dwh["fact_invoices"].filter(F.col("issued_date_key") >= first_year * 10000 + 101)
    cal = F.broadcast(
        dwh["dim_date"].filter(F.col("year") >= first_year).select("date_key", "year", "month_num", "month_name")
    )
    status = F.broadcast(dwh["dim_status"].select("status_key", "status_name"))
    j = facts.join(cal, facts["issued_date_key"] == cal["date_key"]).join(status, "status_key")
    overdue = F.col("status_name") == "overdue"
    return (
        j.groupBy("year", "month_num", "month_name")
        .agg(
            F.count(F.lit(1)).alias("invoices_issued"),
            round_half_up(F.sum("amount"), 2).alias("total_amount_kzt"),
            F.count_if(F.col("status_name") == "paid").alias("paid_count"),
            F.count_if(overdue).alias("overdue_count"),
            round_half_up(F.sum(F.when(overdue, F.col("amount"))), 2).alias("overdue_amount_kzt"),
            exact_avg(F.col("days_to_pay"), 1, 10).alias("avg_days_to_pay"),
        )
        .orderBy("year", "month_num")
    )


def route_efficiency(dwh: dict[str, DataFrame]) -> DataFrame:
    """Every warehouse route with city names and its shipment facts' averages; slowest first."""
    status = F.broadcast(dwh["dim_status"].select("status_key", "status_name"))
    f = dwh["fact_shipments"].filter(F.col("route_key").isNotNull()).join(status, "status_key", "left")
    agg = f.groupBy("route_key").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.sum("days_in_transit").alias("_days"),
        F.count("days_in_transit").alias("_dn"),
        F.sum("total_weight_kg").alias("_weight"),
        F.sum("declared_value_total").alias("_value"),
        F.count_if(F.col("status_name") == "delivered").alias("delivered"),
        F.count_if(F.col("status_name") == "cancelled").alias("cancelled"),
    )
    geo = dwh["dim_geography"]
    o = geo.select(F.col("geography_key").alias("_og"), F.col("city").alias("origin_city"))
    d = geo.select(F.col("geography_key").alias("_dg"), F.col("city").alias("dest_city"))
    r = dwh["dim_route"]
    r = r.join(o, r["origin_geography_key"] == o["_og"]).join(d, r["dest_geography_key"] == d["_dg"])
    r = r.join(agg, "route_key", "left")
    total = F.coalesce(F.col("total_shipments"), F.lit(0)).cast("bigint")
    delivered = F.coalesce(F.col("delivered"), F.lit(0)).cast("bigint")
    return r.select(
        "route_key",
        F.col("name").alias("route_name"),
        "origin_city",
        "dest_city",
        "distance_km",
        "estimated_hours",
        total.alias("total_shipments"),
        round_ratio(F.col("_days"), F.col("_dn"), 1, 10).alias("avg_days_in_transit"),
        round_half_up(F.col("_weight"), 0).alias("total_weight_kg"),
        round_half_up(F.col("_value"), 2).alias("total_declared_value_kzt"),
        delivered.alias("delivered"),
        F.coalesce(F.col("cancelled"), F.lit(0)).cast("bigint").alias("cancelled"),
        percent(delivered, total).alias("delivery_rate_pct"),
    ).orderBy(F.col("avg_days_in_transit").desc_nulls_last(), F.col("route_key"))


def client_segmentation(dwh: dict[str, DataFrame], n: int = 20, fan_out: bool = True) -> DataFrame:
    """Current clients by invoiced total with shipment and payment behaviour.

    Both facts are aggregated per client_key first. With fan_out=True the
    totals are those of joining each client row's s shipment facts with its
    i invoice facts: shipment-side sums times max(i, 1), invoice-side sums
    and counts times max(s, 1); computed from the two aggregates, so the cost
    is linear in the facts, not quadratic per client.
    """
    status = F.broadcast(dwh["dim_status"].select("status_key", "status_name"))
    ships = dwh["fact_shipments"].groupBy("client_key").agg(
        F.count(F.lit(1)).alias("_s"), F.sum("declared_value_total").alias("_v")
    )
    invs = (
        dwh["fact_invoices"]
        .join(status, "status_key", "left")
        .groupBy("client_key")
        .agg(
            F.count(F.lit(1)).alias("_i"),
            F.sum("amount").alias("_a"),
            F.count_if(F.col("status_name") == "paid").alias("_p"),
            F.count_if(F.col("status_name") == "overdue").alias("_o"),
            F.sum("days_to_pay").alias("_d"),
            F.count("days_to_pay").alias("_dn"),
        )
    )
    geo = dwh["dim_geography"].select("geography_key", "city", "country")
    c = dwh["dim_client"].filter(F.col("is_current")).join(geo, "geography_key")
    c = c.join(ships, "client_key", "left").join(invs, "client_key", "left")
    s = F.coalesce(F.col("_s"), F.lit(0))
    i = F.coalesce(F.col("_i"), F.lit(0))
    if fan_out:
        sm, im = F.greatest(s, F.lit(1)), F.greatest(i, F.lit(1))
    else:
        sm, im = F.lit(1), F.lit(1)
    per_row = c.select(
        "client_id",
        "company_name",
        "city",
        "country",
        s.alias("s"),
        (F.col("_v") * im).alias("v"),
        (F.col("_a") * sm).alias("a"),
        (i * sm).alias("it"),
        (F.coalesce(F.col("_p"), F.lit(0)) * sm).alias("p"),
        (F.coalesce(F.col("_o"), F.lit(0)) * sm).alias("o"),
        (F.col("_d") * sm).alias("d"),
        (F.coalesce(F.col("_dn"), F.lit(0)) * sm).alias("dn"),
    )
    g = per_row.groupBy("client_id", "company_name", "city", "country").agg(
        F.sum("s").cast("bigint").alias("total_shipments"),
        F.sum("v").alias("_v"),
        F.sum("a").alias("_a"),
        F.sum("it").cast("bigint").alias("invoices_total"),
        F.sum("p").cast("bigint").alias("invoices_paid"),
        F.sum("o").cast("bigint").alias("invoices_overdue"),
        F.sum("d").alias("_d"),
        F.sum("dn").alias("_dn"),
    )
    return (
        g.select(
            "client_id",
            "company_name",
            "city",
            "country",
            "total_shipments",
            round_half_up(F.col("_v"), 2).alias("total_cargo_value_kzt"),
            round_half_up(F.col("_a"), 2).alias("total_invoiced_kzt"),
            "invoices_total",
            "invoices_paid",
            "invoices_overdue",
            percent(F.col("invoices_paid"), F.col("invoices_total")).alias("payment_rate_pct"),
            round_ratio(F.col("_d"), F.col("_dn"), 1, 10).alias("avg_days_to_pay"),
        )
        .orderBy(F.col("total_invoiced_kzt").desc_nulls_last(), F.col("client_id"), F.col("company_name"), F.col("city"), F.col("country"))
        .limit(n)
    )
