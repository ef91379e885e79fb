"""Warehouse build invariants: every source row stored or logged once, deterministic keys, resumable runs."""

import datetime as dt
from collections import Counter

import pytest

from cargoscope import jobs
from cargoscope.plans import refresh, reports
from cargoscope.plans import warehouse as W
from cargoscope.schema import LOAD_ORDER
from cargoscope.sources.tables import read_table, read_tables

AS_OF = dt.date(2026, 6, 1)
NOW = dt.datetime(2026, 6, 1)


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return read_tables(spark, f"{data_dir}/odd")


def _snapshot(wh):
    return {name: Counter(tuple(r) for r in wh.table(name).collect()) for name in W.WAREHOUSE_TABLES}


def test_rows_stored_plus_rows_logged_equal_source_rows(spark, src, scratch):
    wh = W.build_warehouse(spark, src, scratch, AS_OF, now=NOW)
    summary = {r[0]: (r[1], r[2]) for r in wh.summary_rows}
    sources = {"dim_client": "client_accounts", "dim_warehouse": "warehouses", "dim_vehicle": "vehicles",
               "dim_employee": "employees", "dim_route": "routes", "fact_shipments": "shipments", "fact_invoices": "invoices"}
    for step, table in sources.items():
        inserted, errors = summary[f"dwh.{step}"]
        assert inserted + errors == src[table].count(), step
        assert wh.table(step).count() == inserted
    errors = Counter(r["target_table"] for r in wh.errors().collect())
    for step, (_, n) in summary.items():
        assert errors.get(step, 0) == n
    assert summary["dwh.dim_geography"][1] == 0
    assert wh.errors().select("run_id").distinct().count() == 1
    assert wh.errors().select("error_id").distinct().count() == wh.errors().count()


def test_second_reload_gives_same_tables_and_keeps_the_log(spark, src, scratch):
    first = W.build_warehouse(spark, src, scratch, AS_OF, now=NOW)
    before = _snapshot(first)
    logged = first.errors().count()
    second = W.build_warehouse(spark, src, scratch, AS_OF, now=NOW)
    assert second.run_id != first.run_id
    assert _snapshot(second) == before
    assert second.table("migration_errors").count() == 2 * logged


def test_keys_do_not_depend_on_partition_count(spark, src, scratch):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        three = _snapshot(W.build_warehouse(spark, src, scratch + "-3", AS_OF, now=NOW))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    eight = _snapshot(W.build_warehouse(spark, src, scratch + "-8", AS_OF, now=NOW))
    assert three == eight


def test_run_stopped_mid_build_resumes_to_the_same_tables(spark, src, scratch, monkeypatch):
    unbroken = _snapshot(W.build_warehouse(spark, src, scratch + "-ref", AS_OF, now=NOW))
    real = W._step_plan

    def failing(step, *args):
        if step == "fact_invoices":
            raise RuntimeError("executor lost")
        return real(step, *args)

    monkeypatch.setattr(W, "_step_plan", failing)
    with pytest.raises(RuntimeError):
        W.build_warehouse(spark, src, scratch, AS_OF, now=NOW)
    assert W.latest_run(spark, scratch) is None
    monkeypatch.setattr(W, "_step_plan", real)
    resumed = W.build_warehouse(spark, src, scratch, AS_OF, now=NOW)
    assert _snapshot(resumed) == unbroken
    assert resumed.errors().count() == resumed.table("migration_errors").count()


def test_append_run_logs_collisions(spark, src, scratch):
    W.build_warehouse(spark, src, scratch, AS_OF, now=NOW)
    again = W.build_warehouse(spark, src, scratch, AS_OF, now=NOW, full_reload=False)
    summary = {r[0]: (r[1], r[2]) for r in again.summary_rows}
    assert summary["dwh.dim_geography"][0] == 0
    assert summary["dwh.dim_warehouse"] == (0, src["warehouses"].count())
    codes = Counter((r["target_table"], r["error_code"]) for r in again.errors().collect())
    assert codes[("dwh.dim_vehicle", "23505")] > 0
    current = again.table("dim_client").filter("is_current").groupBy("client_id").count()
    assert current.filter("count < 2").isEmpty()


def test_empty_static_lookup_fails_before_any_change(spark, src, scratch):
    from cargoscope.sources.store import TableStore

    store = TableStore(spark, f"{scratch}/lookups")
    W.build_warehouse(spark, src, scratch, AS_OF, now=NOW)
    empty = spark.createDataFrame([], store.read("dim_status").schema)
    store.write("dim_status", empty)
    runs = spark.read.json(f"{scratch}/_runs").count()
    with pytest.raises(RuntimeError):
        W.build_warehouse(spark, src, scratch, AS_OF, now=NOW)
    assert spark.read.json(f"{scratch}/_runs").count() == runs


# (child table, column, parent table, parent key): every non-NULL reference in the built warehouse.
WAREHOUSE_REFERENCES = [
    ("dim_client", "geography_key", "dim_geography", "geography_key"),
    ("dim_warehouse", "geography_key", "dim_geography", "geography_key"),
    ("dim_vehicle", "vehicle_type_key", "dim_vehicle_type", "vehicle_type_key"),
    ("dim_employee", "role_key", "dim_employee_role", "role_key"),
    ("dim_route", "origin_geography_key", "dim_geography", "geography_key"),
    ("dim_route", "dest_geography_key", "dim_geography", "geography_key"),
    ("fact_shipments", "client_key", "dim_client", "client_key"),
    ("fact_shipments", "vehicle_key", "dim_vehicle", "vehicle_key"),
    ("fact_shipments", "route_key", "dim_route", "route_key"),
    ("fact_shipments", "origin_warehouse_key", "dim_warehouse", "warehouse_key"),
    ("fact_shipments", "dest_warehouse_key", "dim_warehouse", "warehouse_key"),
    ("fact_shipments", "status_key", "dim_status", "status_key"),
    ("fact_shipments", "scheduled_date_key", "dim_date", "date_key"),
    ("fact_shipments", "delivered_date_key", "dim_date", "date_key"),
    ("fact_invoices", "client_key", "dim_client", "client_key"),
    ("fact_invoices", "status_key", "dim_status", "status_key"),
    ("fact_invoices", "issued_date_key", "dim_date", "date_key"),
    ("fact_invoices", "due_date_key", "dim_date", "date_key"),
    ("fact_invoices", "paid_date_key", "dim_date", "date_key"),
    ("bridge_shipment_employees", "shipment_fact_id", "fact_shipments", "shipment_fact_id"),
    ("bridge_shipment_employees", "employee_key", "dim_employee", "employee_key"),
    ("bridge_shipment_employees", "role_key", "dim_employee_role", "role_key"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_built_warehouse_has_unique_keys_and_whole_references(spark, data_dir, folder):
    tables = jobs.dwh(spark, f"{data_dir}/{folder}")
    for name in ["dim_geography", "dim_client", "dim_warehouse", "dim_vehicle", "dim_employee", "dim_route",
                 "fact_shipments", "fact_invoices", "dim_date", "dim_status", "dim_vehicle_type", "dim_employee_role"]:
        key = tables[name].columns[0]
        rows = tables[name].select(key).collect()
        assert all(r[0] is not None for r in rows), name
        assert len(rows) == len({r[0] for r in rows}), name
    bridge = tables["bridge_shipment_employees"].select("shipment_fact_id", "employee_key", "role_key").collect()
    assert len(bridge) == len(set(bridge))
    for child, column, parent, key in WAREHOUSE_REFERENCES:
        parents = {r[0] for r in tables[parent].select(key).collect()}
        dangling = [r[0] for r in tables[child].select(column).collect() if r[0] is not None and r[0] not in parents]
        assert dangling == [], (child, column, dangling[:5])


def test_startup_refresh_stores_every_output(spark, src, scratch):
    first = {r["output_name"]: r["row_count"] for r in refresh.startup_refresh(spark, src, scratch, AS_OF, NOW).collect()}
    (folder,) = {step[0] for step in refresh._steps(spark, scratch)}
    wh = W.open_warehouse(spark, f"{scratch}/{folder}/warehouse")
    tables = wh.tables()
    for name in W.WAREHOUSE_TABLES:
        assert first[f"dwh.{name}"] == tables[name].count(), name
    assert first["monthly_revenue"] == reports.monthly_revenue(tables, AS_OF).count()
    assert first["route_performance"] == reports.route_performance(src).count()
    assert set(first) == {f"dwh.{t}" for t in W.WAREHOUSE_TABLES} | set(refresh.REPORTS)


def test_stopped_refresh_resumes_and_a_finished_one_starts_anew(spark, src, scratch, monkeypatch):
    real, made = refresh._report, []

    def failing(name, *args):
        made.append(name)
        if name == "monthly_revenue" and made.count(name) == 1:
            raise RuntimeError("executor lost")
        return real(name, *args)

    monkeypatch.setattr(refresh, "_report", failing)
    run = lambda tables, state: {r["output_name"]: r["row_count"] for r in refresh.startup_refresh(spark, tables, scratch, AS_OF, NOW, state).collect()}
    with pytest.raises(RuntimeError):
        run(src, "one")
    assert {s[2] for s in refresh._steps(spark, scratch)} == {"load", "warehouse", *refresh.REPORTS[:3]}
    first = run(src, "one")
    assert made == [*refresh.REPORTS[:4], *refresh.REPORTS[3:]]
    half = {**src, "invoices": src["invoices"].where("invoice_id % 2 = 0")}
    assert run(half, "two")["dwh.fact_invoices"] < first["dwh.fact_invoices"]
    assert len(made) == 13


def test_changed_source_files_are_seen(spark, data_dir, scratch):
    for name in [*LOAD_ORDER, "account_revisions"]:
        read_table(spark, f"{data_dir}/odd", name).write.parquet(f"{scratch}/{name}.parquet")
    before = {r[0]: r[1] for r in jobs.build_warehouse(spark, scratch).collect()}
    logged = jobs.migration_errors(spark, scratch).count()
    history = jobs.client_history_scd2(spark, scratch).count()
    assert jobs.warehouse(spark, scratch) is jobs.warehouse(spark, scratch)
    run = jobs.warehouse(spark, scratch).run_id
    none = read_table(spark, f"{data_dir}/odd", "account_revisions").limit(0)
    none.write.mode("overwrite").parquet(f"{scratch}/account_revisions.parquet")
    assert jobs.client_history_scd2(spark, scratch).count() < history
    assert jobs.warehouse(spark, scratch).run_id == run
    half = read_table(spark, f"{data_dir}/odd", "invoices").where("invoice_id % 2 = 0")
    half.write.mode("overwrite").parquet(f"{scratch}/invoices.parquet")
    after = {r[0]: r[1] for r in jobs.build_warehouse(spark, scratch).collect()}
    assert after["dwh.fact_invoices"] < before["dwh.fact_invoices"] and after["dwh.fact_shipments"] == before["dwh.fact_shipments"]
    log = Counter(r["run_id"] for r in jobs.warehouse(spark, scratch).table("migration_errors").collect())
    assert log == {run: logged, jobs.warehouse(spark, scratch).run_id: jobs.migration_errors(spark, scratch).count()}
    assert jobs.warehouse(spark, scratch).table("migration_errors").groupBy("error_id").count().where("count > 1").isEmpty()
