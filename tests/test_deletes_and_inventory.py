"""Deletes by declared actions store what they change; the inventory fact holds what its reference SQL states."""

import datetime as dt
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import cargoscope
from cargoscope import jobs
from cargoscope.operators.deletes import delete_requested
from cargoscope.schema import TABLES
from cargoscope.sources.store import TableStore
from cargoscope.testing import diff, duckdb_views

PLANS = Path(cargoscope.__file__).parent / "plans" / "sql"
NOW = dt.datetime(2026, 6, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inventory_fact_matches_sql(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    con = duckdb.connect()
    duckdb_views(con, path)
    fact = jobs.warehouse_inventory_fact(spark, path)
    want = con.execute((PLANS / "warehouse_rows.sql").read_text() + (PLANS / "warehouse_inventory_fact.sql").read_text()).fetchall()
    assert diff([tuple(r) for r in fact.drop("inventory_fact_id").collect()], want) == ""
    assert fact.select("inventory_fact_id").distinct().count() == len(want)


def _rows(spark, name, *rows):
    """Rows made up for the test: the given columns, all others NULL."""
    names = TABLES[name].column_names
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], TABLES[name].schema)


def test_delete_cascades_clears_and_refuses(spark, scratch):
    tables = {
        "warehouses": _rows(spark, "warehouses", {"warehouse_id": 1, "is_active": False}, {"warehouse_id": 2, "is_active": True}),
        "shipments": _rows(
            spark,
            "shipments",
            {"shipment_id": 10, "origin_warehouse": 1, "dest_warehouse": 1, "status": "cancelled", "version": 3},
            {"shipment_id": 11, "origin_warehouse": 1, "status": "cancelled", "version": 1},
            {"shipment_id": 12, "origin_warehouse": 2, "version": 1},
        ),
        "shipment_items": _rows(spark, "shipment_items", {"item_id": 100, "shipment_id": 11}, {"item_id": 101, "shipment_id": 12}),
        "invoices": _rows(spark, "invoices", {"invoice_id": 5, "shipment_id": 10}),
        "warehouse_inventory": _rows(
            spark,
            "warehouse_inventory",
            {"inventory_id": 7, "warehouse_id": 2, "item_id": 100},
            {"inventory_id": 8, "warehouse_id": 1, "item_id": 101},
            {"inventory_id": 9, "warehouse_id": 2, "item_id": 101},
        ),
    }
    store = TableStore(spark, scratch)
    got = delete_requested(tables, {"warehouses": ~F.col("is_active"), "shipments": F.col("status") == "cancelled"}, store, NOW)
    assert sorted(tuple(r) for r in got.where("outcome <> 'cleared'").drop("version_after").collect()) == [
        ("shipment_items", 100, "deleted"),
        ("shipments", 10, "refused"),
        ("shipments", 11, "deleted"),
        ("warehouse_inventory", 7, "deleted"),
        ("warehouse_inventory", 8, "deleted"),
        ("warehouses", 1, "deleted"),
    ]
    assert [tuple(r) for r in got.where("outcome = 'cleared'").collect()] == [("shipments", 10, "cleared", 5)]
    kept = {r["shipment_id"]: r for r in store.read("shipments").collect()}
    assert sorted(kept) == [10, 12]
    assert (kept[10]["origin_warehouse"], kept[10]["dest_warehouse"], kept[10]["version"], kept[10]["updated_at"]) == (None, None, 5, NOW)
    assert (kept[12]["origin_warehouse"], kept[12]["version"], kept[12]["updated_at"]) == (2, 1, None)
    assert [r["inventory_id"] for r in store.read("warehouse_inventory").collect()] == [9]
    assert store.current_path("invoices") is None
