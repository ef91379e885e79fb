"""Shipment and invoice facts and the shipment-employee bridge.

Lookups against the calendar, status and type tables use broadcasts: those
tables are fixed in size (at most 4,018 rows). Lookups against growing
dimensions (clients, vehicles, facts) are left as equi-joins for adaptive
execution to broadcast when the measured side is small, or to split skewed
partitions (one client may own a large share of shipments) when it is not.
Items and events are aggregated per shipment before they are joined, so no
join multiplies fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.functions.dates import date_key, days_between
from cargoscope.operators.keys import optional_lookup, strict_lookup
from cargoscope.plans.dimensions import ERROR_COLUMNS, shown, tag_errors


def _calendar_key(df: DataFrame, dim_date: DataFrame, day, alias: str) -> DataFrame:
    """yyyyMMdd key of `day` if that day is in the calendar, else NULL."""
    cal = F.broadcast(dim_date.select(F.col("full_date").alias(f"_{alias}_d"), F.col("date_key").alias(alias)).distinct())
    tmp = f"_{alias}_probe"
    return df.withColumn(tmp, day).join(cal, F.col(tmp) == F.col(f"_{alias}_d"), "left").drop(tmp, f"_{alias}_d")


def _status_key(df: DataFrame, dim_status: DataFrame, domain: str, status_col: str) -> DataFrame:
    st = F.broadcast(
        dim_status.filter(F.col("domain") == domain).select(F.col("status_name").alias("_st_name"), F.col("status_key"))
    )
    return df.join(st, df[status_col] == st["_st_name"], "left").drop("_st_name")


def _exists(df: DataFrame, dim: DataFrame, dim_key: str, col: str, flag: str) -> DataFrame:
    keys = dim.select(F.col(dim_key).alias(f"_{flag}_k")).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, df[col] == keys[f"_{flag}_k"], "left").drop(f"_{flag}_k")


def item_measures(items: DataFrame) -> DataFrame:
    """Per shipment: item rows (repeats counted) and the sum of declared values."""
    return items.groupBy("shipment_id").agg(
        F.count(F.lit(1)).cast("int").alias("item_count"), F.sum("declared_value").alias("_value_sum")
    )


def fact_shipments(
    shipments: DataFrame,
    items: DataFrame,
    dwh: dict[str, DataFrame],
    key_offset: int = 0,
) -> DataFrame:
    """One tagged row per shipment; see the module notes for the join strategy.

    Checks, first failure wins: client (P0002 none / P0003 several current
    rows), status (P0002), scheduled date in the calendar (P0002), item value
    overflow (22003), then vehicle, route, origin and destination warehouse
    absent from their dimensions (23503). shipment_fact_id is the shipment id
    offset past the stored facts, so it is distinct without a global sort.
    """
    s = shipments.alias("s")
    s = s.join(item_measures(items), "shipment_id", "left")
    current = dwh["dim_client"].filter(F.col("is_current"))
    s = strict_lookup(s, current, {"client_id": "client_id"}, "client_key", "client")
    s = _status_key(s, dwh["dim_status"], "shipment", "status")
    s = _calendar_key(s, dwh["dim_date"], F.col("scheduled_date"), "scheduled_date_key")
    s = _calendar_key(s, dwh["dim_date"], F.to_date("delivered_at"), "delivered_date_key")
    s = _exists(s, dwh["dim_vehicle"], "vehicle_key", "vehicle_id", "_veh_ok")
    route = dwh["dim_route"].select(F.col("route_key").alias("_rk"), F.col("distance_km").alias("route_distance_km"))
    route = route.dropDuplicates(["_rk"]).withColumn("_route_ok", F.lit(True))
    s = s.join(route, s["route_id"] == route["_rk"], "left").drop("_rk")
    s = _exists(s, dwh["dim_warehouse"], "warehouse_key", "origin_warehouse", "_orig_ok")
    s = _exists(s, dwh["dim_warehouse"], "warehouse_key", "dest_warehouse", "_dest_ok")
    value_total = F.col("_value_sum").try_cast("decimal(14,2)")

    def missing(col: str, ok: str):
        return F.col(col).isNotNull() & F.col(ok).isNull()

    fk_msg = "insert or update on table fact_shipments violates foreign key constraint on %s"
    checks = [
        (F.col("client_matches") == 0, "P0002", F.lit("query returned no rows")),
        (F.col("client_matches") > 1, "P0003", F.lit("query returned more than one row")),
        (F.col("status_key").isNull(), "P0002", F.lit("query returned no rows")),
        (F.col("scheduled_date_key").isNull(), "P0002", F.lit("query returned no rows")),
        (F.col("_value_sum").isNotNull() & value_total.isNull(), "22003", F.lit("numeric field overflow")),
        (missing("vehicle_id", "_veh_ok"), "23503", F.lit(fk_msg % "vehicle_key")),
        (missing("route_id", "_route_ok"), "23503", F.lit(fk_msg % "route_key")),
        (missing("origin_warehouse", "_orig_ok"), "23503", F.lit(fk_msg % "origin_warehouse_key")),
        (missing("dest_warehouse", "_dest_ok"), "23503", F.lit(fk_msg % "dest_warehouse_key")),
    ]
    tagged = tag_errors(s, checks, F.col("shipment_id").cast("string"), ["shipment_id", "client_id", "status", "scheduled_date"])
    return tagged.select(
        (F.col("shipment_id") + F.lit(key_offset)).cast("bigint").alias("shipment_fact_id"),
        "shipment_id",
        F.col("client_key").cast("bigint"),
        F.col("vehicle_id").alias("vehicle_key"),
        F.col("route_id").alias("route_key"),
        F.col("origin_warehouse").alias("origin_warehouse_key"),
        F.col("dest_warehouse").alias("dest_warehouse_key"),
        "status_key",
        "scheduled_date_key",
        "delivered_date_key",
        "total_weight_kg",
        "total_volume_m3",
        F.coalesce(F.col("item_count"), F.lit(0)).cast("int").alias("item_count"),
        value_total.alias("declared_value_total"),
        F.col("route_distance_km").alias("distance_km"),
        days_between(F.to_date("delivered_at"), F.col("scheduled_date")).cast("int").alias("days_in_transit"),
        *ERROR_COLUMNS,
    )


def fact_invoices(
    invoices: DataFrame,
    dwh: dict[str, DataFrame],
    as_of: dt.date,
    key_offset: int = 0,
) -> DataFrame:
    """One tagged row per invoice.

    Checks, first failure wins: client (P0002 / P0003), invoice status
    (P0002), issue date in the calendar (P0002), due date in the calendar
    (P0001). The shipment need not exist. Day counts come from the source
    dates, so a payment outside the calendar still has days_to_pay.
    """
    i = invoices
    current = dwh["dim_client"].filter(F.col("is_current"))
    i = strict_lookup(i, current, {"client_id": "client_id"}, "client_key", "client")
    i = _status_key(i, dwh["dim_status"], "invoice", "status")
    i = _calendar_key(i, dwh["dim_date"], F.col("issued_at"), "issued_date_key")
    i = _calendar_key(i, dwh["dim_date"], F.col("due_at"), "due_date_key")
    i = _calendar_key(i, dwh["dim_date"], F.col("paid_at"), "paid_date_key")
    checks = [
        (F.col("client_matches") == 0, "P0002", F.lit("query returned no rows")),
        (F.col("client_matches") > 1, "P0003", F.lit("query returned more than one row")),
        (F.col("status_key").isNull(), "P0002", F.lit("query returned no rows")),
        (F.col("issued_date_key").isNull(), "P0002", F.lit("query returned no rows")),
        (
            F.col("due_date_key").isNull(),
            "P0001",
            F.format_string("The calendar has no day for due date %s", shown(F.col("due_at"))),
        ),
    ]
    overdue_days = F.greatest(F.lit(0), days_between(F.lit(as_of), F.col("due_at")))
    tagged = tag_errors(
        i,
        checks,
        F.col("invoice_id").cast("string"),
        ["invoice_id", "client_id", "status", "issued_at", "due_at"],
    )
    return tagged.select(
        (F.col("invoice_id") + F.lit(key_offset)).cast("bigint").alias("invoice_fact_id"),
        "invoice_id",
        "shipment_id",
        F.col("client_key").cast("bigint"),
        "issued_date_key",
        "due_date_key",
        "paid_date_key",
        "status_key",
        "amount",
        days_between(F.col("paid_at"), F.col("issued_at")).cast("int").alias("days_to_pay"),
        F.when(F.col("status").isin("unpaid", "overdue"), overdue_days).otherwise(F.lit(0)).cast("int").alias("days_overdue"),
        *ERROR_COLUMNS,
    )


def bridge_shipment_employees(
    events: DataFrame,
    employees: DataFrame,
    dwh: dict[str, DataFrame],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Events per (shipment, employee) under the employee's current role.

    Events are counted per (shipment, employee) first, which also collapses
    the busiest employee's rows before any join on employee. Events with a
    NULL or unknown employee drop out without an error. A group is rejected
    P0001 without a shipment fact or a known role, 23505 if the stored bridge
    already has it, 23503 if the employee is missing from dim_employee.
    """
    counts = (
        events.filter(F.col("employee_id").isNotNull())
        .groupBy("shipment_id", "employee_id")
        .agg(F.count(F.lit(1)).cast("int").alias("event_count"))
    )
    emp = employees.select(F.col("employee_id").alias("_emp_id"), F.col("role"))
    g = counts.join(emp, counts["employee_id"] == emp["_emp_id"], "inner").drop("_emp_id")
    roles = F.broadcast(dwh["dim_employee_role"].select(F.col("role_name").alias("_role"), "role_key"))
    g = g.join(roles, g["role"] == roles["_role"], "left").drop("_role")
    g = optional_lookup(g, dwh["fact_shipments"], {"shipment_id": "shipment_id"}, "shipment_fact_id", "shipment_fact_id")
    g = _exists(g, dwh["dim_employee"], "employee_key", "employee_id", "_emp_ok")
    dup = F.lit(False)
    if existing is not None:
        taken = existing.select(
            F.col("shipment_fact_id").alias("_t_f"), F.col("employee_key").alias("_t_e"), F.col("role_key").alias("_t_r")
        ).distinct().withColumn("_taken", F.lit(True))
        g = g.join(
            taken,
            (g["shipment_fact_id"] == taken["_t_f"]) & (g["employee_id"] == taken["_t_e"]) & (g["role_key"] == taken["_t_r"]),
            "left",
        ).drop("_t_f", "_t_e", "_t_r")
        dup = F.coalesce(F.col("_taken"), F.lit(False))
    checks = [
        (
            F.col("shipment_fact_id").isNull(),
            "P0001",
            F.format_string("Shipment %s has no row in fact_shipments", F.col("shipment_id").cast("string")),
        ),
        (F.col("role_key").isNull(), "P0001", F.format_string('Unknown employee role: "%s"', shown(F.col("role")))),
        (dup, "23505", F.lit("duplicate key value violates unique constraint on bridge_shipment_employees")),
        (F.col("_emp_ok").isNull(), "23503", F.lit("insert or update on table bridge_shipment_employees violates foreign key constraint on employee_key")),
    ]
    source_id = F.concat(F.lit("shipment_id="), F.col("shipment_id").cast("string"), F.lit("/employee_id="), F.col("employee_id").cast("string"))
    tagged = tag_errors(g, checks, source_id, ["shipment_id", "employee_id", "role", "event_count"])
    return tagged.select(
        "shipment_fact_id",
        "shipment_id",
        F.col("employee_id").alias("employee_key"),
        "role_key",
        "event_count",
        *ERROR_COLUMNS,
    )


def warehouse_inventory_fact(inventory: DataFrame, items: DataFrame, dwh: dict[str, DataFrame]) -> DataFrame:
    """One tagged row per inventory row, with the measures of its item.

    Checks, first failure wins: storing date in the calendar (P0002), warehouse
    in its dimension (23503). Copies of an item count once; an item that
    doesn't exist leaves its measures NULL. Ids of the fact are distinct, but
    fixed only once the result is stored.
    """
    measures = ["shipment_id", "quantity", "volume_m3", "declared_value"]
    item = items.groupBy(F.col("item_id").alias("_item")).agg(F.min(F.struct(*measures)).alias("_measures"))
    i = inventory.join(item, F.col("item_id") == F.col("_item"), "left")
    i = _calendar_key(i, dwh["dim_date"], F.to_date("stored_at"), "stored_date_key")
    i = _calendar_key(i, dwh["dim_date"], F.to_date("removed_at"), "removed_date_key")
    i = _exists(i, dwh["dim_warehouse"], "warehouse_key", "warehouse_id", "_wh_ok")
    checks = [
        (F.col("stored_date_key").isNull(), "P0002", F.format_string("The calendar has no day for storing time %s", shown(F.col("stored_at")))),
        (F.col("_wh_ok").isNull(), "23503", F.format_string("The warehouse dimension lacks warehouse %s", shown(F.col("warehouse_id")))),
    ]
    tagged = tag_errors(i, checks, F.col("inventory_id").cast("string"), ["inventory_id", "warehouse_id", "item_id", "stored_at"])
    return tagged.select(
        (F.monotonically_increasing_id() + 1).alias("inventory_fact_id"),
        "inventory_id",
        "item_id",
        "_measures.shipment_id",
        F.col("warehouse_id").alias("warehouse_key"),
        F.col("stored_date_key").cast("int"),
        F.col("removed_date_key").cast("int"),
        days_between(F.to_date("removed_at"), F.to_date("stored_at")).cast("int").alias("days_stored"),
        "_measures.quantity",
        (F.col("_measures.volume_m3") * F.col("_measures.quantity")).cast("decimal(20,3)").alias("volume_m3"),
        "_measures.declared_value",
        *ERROR_COLUMNS,
    )
