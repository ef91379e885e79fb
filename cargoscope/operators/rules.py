"""Business rules of the order system, checked against real tables.

They restate what a well-formed shipment, invoice or event history looks like
and report where the stored data departs from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.schema import EVENT_CHAINS


def shipment_totals(items: DataFrame) -> DataFrame:
    """Weight and volume as sum(unit x quantity) rounded to 2 places; value as sum of declared values.

    Declared value is per line, not per unit, so it is not multiplied by the
    quantity. Repeated item rows count each time; NULLs are skipped.
    """
    return items.groupBy("shipment_id").agg(
        F.round(F.sum(F.col("weight_kg") * F.col("quantity")), 2).cast("decimal(20,2)").alias("total_weight_kg"),
        F.round(F.sum(F.col("volume_m3") * F.col("quantity")), 2).cast("decimal(20,2)").alias("total_volume_m3"),
        F.sum("declared_value").cast("decimal(22,2)").alias("declared_value_total"),
        F.count(F.lit(1)).alias("item_rows"),
    )


def invoice_status(invoices: DataFrame, as_of: dt.date, terms_days: int = 30) -> DataFrame:
    """Status derived from the dates: cancelled kept, else paid, else overdue past due, else unpaid."""
    due = F.date_add(F.col("issued_at"), terms_days)
    derived = (
        F.when(F.col("status") == "cancelled", F.lit("cancelled"))
        .when(F.col("paid_at").isNotNull(), F.lit("paid"))
        .when(due < F.lit(as_of), F.lit("overdue"))
        .otherwise(F.lit("unpaid"))
    )
    return invoices.select(
        "invoice_id",
        due.alias("due_at_derived"),
        derived.alias("derived_status"),
        (~derived.eqNullSafe(F.col("status"))).alias("changed"),
    )


def expected_chain():
    """A map column from shipment status to its expected event chain."""
    pairs = []
    for status, chain in EVENT_CHAINS.items():
        pairs += [F.lit(status), F.array(*[F.lit(e) for e in chain])]
    return F.create_map(*pairs)


def event_chain_check(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Each shipment's events in time order (ties by event id) against its status's chain.

    Events are grouped per shipment, a group bounded by one shipment's
    history; repeated event rows count once.
    """
    observed = events.groupBy("shipment_id").agg(
        F.sort_array(F.collect_set(F.struct("occurred_at", "event_id", "event_type"))).alias("_evs")
    )
    j = shipments.select("shipment_id", "status").join(observed, "shipment_id", "left")
    obs = F.coalesce(F.transform("_evs", lambda e: e["event_type"]), F.array().cast("array<string>"))
    exp = F.element_at(expected_chain(), F.col("status"))
    return j.select(
        "shipment_id",
        "status",
        obs.alias("observed"),
        exp.alias("expected"),
        F.coalesce(obs == exp, F.lit(False)).alias("matches"),
    )


def staged_inventory(shipments: DataFrame, items: DataFrame) -> DataFrame:
    """Items of pending and in-transit shipments placed at their origin warehouse, once per pair."""
    open_ships = shipments.filter(
        F.col("status").isin("pending", "in_transit") & F.col("origin_warehouse").isNotNull()
    ).select("shipment_id", F.col("origin_warehouse").alias("warehouse_id"), F.col("created_at").alias("stored_at"))
    return (
        open_ships.join(items.select("shipment_id", "item_id"), "shipment_id")
        .select("warehouse_id", "item_id", "stored_at")
        .dropDuplicates(["warehouse_id", "item_id"])
    )


def inventory_discrepancies(staged: DataFrame, inventory: DataFrame) -> DataFrame:
    """Pairs staged but not recorded in inventory (still stored), or recorded but not staged."""
    expected = staged.select("warehouse_id", "item_id").distinct().withColumn("_e", F.lit(True))
    recorded = (
        inventory.filter(F.col("removed_at").isNull()).select("warehouse_id", "item_id").distinct().withColumn("_r", F.lit(True))
    )
    j = expected.join(recorded, ["warehouse_id", "item_id"], "full_outer")
    return j.filter(F.col("_e").isNull() | F.col("_r").isNull()).select(
        "warehouse_id", "item_id", F.when(F.col("_r").isNull(), F.lit("not_recorded")).otherwise(F.lit("not_expected")).alias("side")
    )


def shipment_weight_reconciliation(shipments: DataFrame, items: DataFrame) -> DataFrame:
    """Booked weight against the weight recomputed from items, with a verdict per shipment."""
    totals = shipment_totals(items).select("shipment_id", F.col("total_weight_kg").alias("item_weight_kg"), "item_rows")
    j = shipments.select("shipment_id", F.col("total_weight_kg").alias("stored_weight_kg")).join(totals, "shipment_id", "left")
    diff = (F.col("stored_weight_kg") - F.col("item_weight_kg")).cast("decimal(21,2)")
    verdict = (
        F.when(F.col("item_rows").isNull(), F.lit("no_items"))
        .when(F.col("stored_weight_kg").isNull(), F.lit("no_stored"))
        .when(F.col("item_weight_kg").isNull(), F.lit("no_item_weight"))
        .when(F.abs(diff) <= F.col("item_weight_kg") * F.lit(0.01).cast("decimal(3,2)"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select("shipment_id", "stored_weight_kg", "item_weight_kg", diff.alias("difference"), verdict.alias("verdict"))
