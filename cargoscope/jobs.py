"""Runnable jobs: each takes a session and the folder holding the operational
tables, and returns the job's result as a DataFrame.

Jobs that read the warehouse share one build per session and source folder,
stored under the session's checkpoint folder (see `cargoscope.session`). The
build is written once and later jobs read its Parquet tables, so reports never
recompute the dimensions and facts they depend on.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import threading
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoscope.operators import deletes, integrity, keys, mutate, rules
from cargoscope.plans import analytics, billing, connections, dispatch, erasure, facts, loading, patterns, refresh, repairs, reports, static, trends
from cargoscope.plans.concurrent import run_together
from cargoscope.plans.warehouse import Warehouse, open_warehouse
from cargoscope.plans.warehouse import build_warehouse as run_build
from cargoscope.plans.warehouse import errors_by_run as build_errors_by_run
from cargoscope.schema import ACCOUNT_FIELDS
from cargoscope.session import scratch_path, work_dir
from cargoscope.sources import csv as csv_io
from cargoscope.sources import export
from cargoscope.sources import tables as tables_mod
from cargoscope.sources.store import TableStore
from cargoscope.sources.tables import read_tables, readable_tables, source_state

AS_OF = dt.date(2026, 6, 1)
NOW = dt.datetime(2026, 6, 1, 0, 0, 0)

_lock = threading.Lock()
_built: dict[str, Warehouse] = {}


def sources(spark: SparkSession, source_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    return read_tables(spark, source_dir, names)


def _code_fingerprint() -> str:
    """A digest of this package's code and SQL, so stored builds are reused only by the code that made them."""
    digest = hashlib.sha1()
    root = Path(__file__).parent
    for path in sorted(root.rglob("*")):
        if path.suffix in (".py", ".sql") and not {"__pycache__", "llm"} & set(path.parts):  # the warehouse uses nothing from llm
            digest.update(str(path.relative_to(root)).encode())
            digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


CODE_VERSION = _code_fingerprint()


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Where the warehouse of `source_dir` lives, with the error log of all its builds."""
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/cargoscope/warehouse/{digest}"


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse built from `source_dir`: reused as long as the source files and the code are the same.

    Otherwise it is reloaded in place, which keeps the lookups and the error
    log. A stopped build is resumed by the next session.
    """
    with _lock:
        root, state = warehouse_root(spark, source_dir), f"{CODE_VERSION}-{source_state(spark, source_dir)}"
        wh = _built.get(f"{root}/{state}")
        if wh is None or wh.spark is not spark:
            wh = open_warehouse(spark, root, state) or run_build(
                spark, sources(spark, source_dir), root, as_of=AS_OF, now=NOW, source_state=state
            )
            _built[f"{root}/{state}"] = wh
        return wh


def dwh(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return warehouse(spark, source_dir).tables()


# Reports over the operational tables.


def top_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten clients with the most shipments, totals as the fan-out join gives them."""
    return reports.top_clients(sources(spark, source_dir, ["client_accounts", "shipments", "invoices"]))


def top_clients_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten clients with the most shipments, every shipment and invoice counted once."""
    return reports.top_clients(sources(spark, source_dir, ["client_accounts", "shipments", "invoices"]), fan_out=False)


def route_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every route with outcome counts, delivery rate and fractional days in transit."""
    return reports.route_performance(sources(spark, source_dir, ["routes", "shipments"]))


def employee_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty employees with the most delivery events."""
    return reports.employee_workload(sources(spark, source_dir, ["employees", "delivery_events"]))


# Reports over the warehouse.


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices, amounts and payment health per issue month."""
    return reports.monthly_revenue(dwh(spark, source_dir), AS_OF)


def route_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every warehouse route, slowest first."""
    return reports.route_efficiency(dwh(spark, source_dir))


def client_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty current clients by invoiced total, totals as the fan-out join gives them."""
    return reports.client_segmentation(dwh(spark, source_dir))


def client_segmentation_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty current clients by true invoiced total."""
    return reports.client_segmentation(dwh(spark, source_dir), fan_out=False)


# Warehouse tables and the build itself.


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full reload of the warehouse (once for each state of the source files); rows stored and logged per derived table."""
    return warehouse(spark, source_dir).summary()


def _table(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return warehouse(spark, source_dir).table(name)

    job.__name__ = name
    job.__doc__ = f"The warehouse table {name} of the current build."
    return job


dim_date = _table("dim_date")
dim_geography = _table("dim_geography")
dim_vehicle_type = _table("dim_vehicle_type")
dim_employee_role = _table("dim_employee_role")
dim_status = _table("dim_status")
dim_client = _table("dim_client")
dim_warehouse = _table("dim_warehouse")
dim_vehicle = _table("dim_vehicle")
dim_employee = _table("dim_employee")
dim_route = _table("dim_route")
fact_shipments = _table("fact_shipments")
fact_invoices = _table("fact_invoices")
bridge_shipment_employees = _table("bridge_shipment_employees")


def migration_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The error-log rows of the current build's run."""
    return warehouse(spark, source_dir).errors()


def errors_by_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows of the current build counted by target table and error code."""
    wh = warehouse(spark, source_dir)
    return build_errors_by_run(wh.table("migration_errors"), wh.run_id)


# Business questions and reporting transforms over the warehouse.


def on_time_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time, late and unknown deliveries per scheduled month."""
    return analytics.on_time_delivery(dwh(spark, source_dir))


def transit_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean whole days in transit per route."""
    return analytics.transit_by_route(dwh(spark, source_dir))


def transit_by_vehicle_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean whole days in transit per vehicle type."""
    return analytics.transit_by_vehicle_type(dwh(spark, source_dir))


def route_failure_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes ranked by cancelled and returned share."""
    return analytics.route_failure_rates(dwh(spark, source_dir))


def shipment_volume_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly shipments and weight with month-over-month change."""
    return analytics.shipment_volume_trend(dwh(spark, source_dir))


def top_clients_by_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten clients with the most shipment facts and their declared value."""
    return analytics.top_clients_by_value(dwh(spark, source_dir))


def clients_most_overdue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten clients with the most overdue invoices."""
    return analytics.clients_most_overdue(dwh(spark, source_dir))


def revenue_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoiced amount by year, quarter and month with subtotals."""
    return analytics.revenue_by_period(dwh(spark, source_dir))


def days_to_pay_by_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days to pay per client."""
    return analytics.days_to_pay_by_client(dwh(spark, source_dir))


def days_to_pay_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days to pay per invoice status."""
    return analytics.days_to_pay_by_status(dwh(spark, source_dir))


def overdue_outstanding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total amount outstanding past its due date."""
    return analytics.overdue_outstanding(dwh(spark, source_dir), AS_OF)


def overdue_by_shipment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overdue rate of invoices by their shipment's status."""
    return analytics.overdue_by_shipment_profile(dwh(spark, source_dir))


def overdue_by_route_and_vehicle_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overdue rate by shipment route and vehicle type, alone and combined."""
    return analytics.overdue_by_route_and_vehicle_type(dwh(spark, source_dir))


def geography_uppercase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geography with upper-case city names."""
    return analytics.geography_uppercase(dwh(spark, source_dir))


def overdue_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each invoice fact with its overdue ageing band."""
    return analytics.overdue_category(dwh(spark, source_dir))


def overdue_ageing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices, amount and clients per ageing band."""
    return analytics.overdue_ageing_summary(dwh(spark, source_dir))


def geography_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments by client country and city with subtotals."""
    return analytics.geography_hierarchy(dwh(spark, source_dir))


def calendar_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments by scheduled year, quarter, month and day with subtotals."""
    return analytics.calendar_hierarchy(dwh(spark, source_dir))


def approx_distinct_shipments_per_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and approximate distinct shipments per employee."""
    return analytics.approx_distinct_shipments_per_employee(sources(spark, source_dir, ["delivery_events"])["delivery_events"])


def approx_transit_quantiles_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days in transit per route."""
    return analytics.approx_transit_quantiles_by_route(dwh(spark, source_dir))


# Data rules over the operational tables.


def shipment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shipment weight, volume and value recomputed from items."""
    return rules.shipment_totals(sources(spark, source_dir, ["shipment_items"])["shipment_items"])


def invoice_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice status derived from dates as of the run day."""
    return rules.invoice_status(sources(spark, source_dir, ["invoices"])["invoices"], AS_OF)


def event_chain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed against expected event chains per shipment."""
    src = sources(spark, source_dir, ["shipments", "delivery_events"])
    return rules.event_chain_check(src["shipments"], src["delivery_events"])


def staged_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items of open shipments placed at their origin warehouse."""
    src = sources(spark, source_dir, ["shipments", "shipment_items"])
    return rules.staged_inventory(src["shipments"], src["shipment_items"])


def inventory_discrepancies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged inventory against recorded inventory."""
    src = sources(spark, source_dir, ["shipments", "shipment_items", "warehouse_inventory"])
    return rules.inventory_discrepancies(rules.staged_inventory(src["shipments"], src["shipment_items"]), src["warehouse_inventory"])


def shipment_weight_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked against item-derived shipment weight."""
    src = sources(spark, source_dir, ["shipments", "shipment_items"])
    return rules.shipment_weight_reconciliation(src["shipments"], src["shipment_items"])


def client_frequency_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly shipments per client attributed to the client version valid at the time."""
    tables = dwh(spark, source_dir)
    return analytics.client_frequency_history(tables["fact_shipments"], tables["dim_client"], _client_history(spark, source_dir))


# Loading, validation and key bookkeeping over the operational tables.


def validate_operational_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every constraint violation in the ten operational tables."""
    return integrity.validate_tables(sources(spark, source_dir))


def load_operational_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-or-nothing load of the ten tables into a new store; rows loaded and status per table."""
    store = TableStore(spark, scratch_path(spark, "operational"))
    return loading.load_tables(spark, readable_tables(read_tables, spark, source_dir), store)


def load_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-level load into a new store with a quarantine; counts per table."""
    return loading.load_with_quarantine(spark, readable_tables(read_tables, spark, source_dir), scratch_path(spark, "quarantine-load"))


def key_high_water(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and largest key per operational table."""
    return tables_mod.key_high_water(sources(spark, source_dir))


def csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client accounts written as CSV and read back with the declared schema."""
    accounts = sources(spark, source_dir, ["client_accounts"])["client_accounts"]
    return csv_io.csv_round_trip(accounts, scratch_path(spark, "csv", "client_accounts"))


def export_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The thirteen warehouse tables written to a new folder; rows written per table."""
    return export.export_warehouse(spark, dwh(spark, source_dir), scratch_path(spark, "export"))


# Batch changes.


def _snapshot(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return TableStore(spark, scratch_path(spark, "snapshots")).write(name, df)


def apply_client_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client accounts after applying every revision as a versioned update."""
    src = sources(spark, source_dir, ["client_accounts", "account_revisions"])
    updated = mutate.versioned_update(
        src["client_accounts"], src["account_revisions"], "client_id", ACCOUNT_FIELDS, ["changed_at", "revision_id"], NOW
    )
    return _snapshot(spark, "client_accounts", updated)


def apply_client_revisions_optimistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome per revision when revisions apply only on a matching expected version."""
    src = sources(spark, source_dir, ["client_accounts", "account_revisions"])
    updated, outcomes, conflicts = mutate.optimistic_update(src["client_accounts"], src["account_revisions"], NOW)
    store = TableStore(spark, scratch_path(spark, "snapshots"))
    outcomes = store.write("revision_outcomes", outcomes)
    store.write("client_accounts", updated)
    store.write("revision_conflicts", outcomes.filter(F.col("outcome") == "conflict"))
    return outcomes


def repair_and_reload_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mend what the build rejected, rebuild from the repaired tables, and tell which rows are still rejected.

    The new build's tables and its part of the error log lie beside the first's.
    """
    before = warehouse(spark, source_dir)
    root, state = before.root, f"{CODE_VERSION}-{source_state(spark, source_dir)}-repaired"
    with _lock:
        after = open_warehouse(spark, root, state)
        if after is None:
            store = TableStore(spark, f"{root}/repaired")
            src = {name: store.write(name, df) for name, df in repairs.repaired_tables(sources(spark, source_dir)).items()}
            after = run_build(spark, src, root, as_of=AS_OF, now=NOW, source_state=state)
    return repairs.reject_outcomes(before, after)


def merge_duplicate_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge clients that share an email, and point their shipments and invoices to the one that stays."""
    src = sources(spark, source_dir, ["client_accounts", "shipments", "invoices"])
    return repairs.merge_duplicate_clients(src, TableStore(spark, scratch_path(spark, "snapshots")), NOW)


def erase_former_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase the personal details of clients who stopped shipping three years ago, in the source tables and in the warehouse."""
    src = sources(spark, source_dir, ["client_accounts", "account_revisions", "shipments"])
    former = erasure.former_clients(src["client_accounts"], src.pop("shipments"), AS_OF.replace(year=AS_OF.year - 3))
    wh = warehouse(spark, source_dir)
    stored = {name: wh.table(name) for name in ("dim_client", "migration_errors")} | {"client_history": _client_history(spark, source_dir)}
    return erasure.erase_clients(src | stored, former, TableStore(spark, scratch_path(spark, "snapshots")), NOW)


def reassign_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Give every upcoming shipment an available vehicle with room on its day and route."""
    src = sources(spark, source_dir, ["shipments", "shipment_items", "vehicles"])
    return dispatch.reassign_vehicles(src, TableStore(spark, scratch_path(spark, "snapshots")), AS_OF, NOW)


def _client_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client dimension with revisions applied as type 2 history, stored beside the warehouse run.

    History depends only on the run's client and geography dimensions and on
    the revisions, so it is computed once per run and state of the revision
    files, and every report reads the stored table; an interrupted write is
    redone on the next call.
    """
    wh = warehouse(spark, source_dir)
    store = TableStore(spark, f"{wh.root}/runs/{wh.run_id}/client_history-{source_state(spark, source_dir, ['account_revisions'])}")
    with _lock:
        history = store.read("client_history")
        if history is None:
            tables = wh.tables()
            revisions = sources(spark, source_dir, ["account_revisions"])["account_revisions"]
            history = mutate.update_client_history(store, tables["dim_client"], revisions, tables["dim_geography"])
    return history


def client_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client dimension after applying revisions as type 2 history."""
    return _client_history(spark, source_dir)


def insert_new_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client accounts plus a first-version row for each client only revisions name."""
    src = sources(spark, source_dir, ["client_accounts", "account_revisions"])
    return mutate.insert_if_missing_clients(src["client_accounts"], src["account_revisions"])


def delete_cancelled_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purge cancelled, uninvoiced shipments with their items, inventory rows and events."""
    src = sources(spark, source_dir, ["shipments", "shipment_items", "delivery_events", "warehouse_inventory", "invoices"])
    doomed = (
        src["shipments"]
        .filter(F.col("status") == "cancelled")
        .join(src["invoices"].select("shipment_id"), "shipment_id", "left_anti")
        .select("shipment_id")
    )
    store = TableStore(spark, scratch_path(spark, "snapshots"))
    result = mutate.delete_cascade(src, store.write("deleted_shipments", doomed.distinct()))
    paths = {name: store.new_version_path(name) for name in result}
    run_together({name: (lambda name=name: result[name][0].write.parquet(paths[name])) for name in result})
    store.commit_many(paths)
    kept = {name: spark.read.parquet(path) for name, path in paths.items()}
    counts = loading.row_counts({(name, when): df for when, tables in (("before", src), ("after", kept)) for name, df in tables.items() if name in result})
    rows = [(name, counts[name, "before"], counts[name, "before"] - counts[name, "after"], counts[name, "after"]) for name in result]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")


def delete_inactive_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete inactive employees, NULL references to them; one row per changed row."""
    src = sources(spark, source_dir, ["employees", "vehicles", "delivery_events"])
    gone = src["employees"].filter(~F.col("is_active")).select("employee_id")
    new_tables, changes = mutate.delete_set_null(src, gone, NOW)
    store = TableStore(spark, scratch_path(spark, "snapshots"))
    for name, df in new_tables.items():
        store.write(name, df)
    return store.write("changed_rows", changes)


def delete_old_clients_restricted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blockers of deleting clients created before 2019; nothing is deleted if any exists."""
    src = sources(spark, source_dir, ["client_accounts", "shipments", "invoices"])
    requested = src["client_accounts"].filter(F.col("created_at") < F.lit(dt.datetime(2019, 1, 1))).select("client_id")
    blockers = mutate.delete_restrict_blockers(src, requested)
    if blockers.isEmpty():
        remaining = src["client_accounts"].join(requested.distinct(), "client_id", "left_anti")
        _snapshot(spark, "client_accounts", remaining)
    return blockers


def apply_delete_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete retired warehouses, vehicles, routes and old cancelled shipments by the declared delete actions."""
    names = ["warehouses", "vehicles", "routes", "shipments", "shipment_items", "delivery_events", "invoices", "warehouse_inventory"]
    requested = {
        "warehouses": ~F.col("is_active"),
        "vehicles": F.col("year") < 2010,
        "routes": F.col("distance_km").isNull(),
        "shipments": (F.col("status") == "cancelled") & (F.col("scheduled_date") < F.lit(dt.date(2024, 1, 1))),
    }
    store = TableStore(spark, scratch_path(spark, "snapshots"))
    return deletes.delete_requested(sources(spark, source_dir, names), requested, store, NOW)


# Warehouse bookkeeping.


def seed_static_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed the four lookups twice into a new store; the second run inserts nothing."""
    store = TableStore(spark, scratch_path(spark, "lookups"))
    static.seed_static_lookups(spark, store)
    second = static.seed_static_lookups(spark, store)
    return second.select("table_name", "row_count", F.col("inserted").alias("inserted_second_run"))


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free keys for known geography pairs, then continuing keys for pairs new in revisions."""
    geo = dwh(spark, source_dir)["dim_geography"].select("city", "country")
    existing = keys.assign_surrogate_keys(geo, ["city", "country"], "geography_key")
    m = geo.count()
    revisions = sources(spark, source_dir, ["account_revisions"])["account_revisions"]
    new_pairs = (
        revisions.select("city", "country").dropna().distinct().join(geo, ["city", "country"], "left_anti")
    )
    fresh = keys.assign_surrogate_keys(new_pairs, ["city", "country"], "geography_key", start=m)
    return existing.withColumn("origin", F.lit("existing")).unionByName(fresh.withColumn("origin", F.lit("new"))).select(
        "geography_key", "city", "country", "origin"
    )


def strict_client_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shipment's client resolved against current client rows: found, P0002 or P0003."""
    current = dwh(spark, source_dir)["dim_client"].filter(F.col("is_current"))
    ships = sources(spark, source_dir, ["shipments"])["shipments"].select("shipment_id", "client_id")
    looked = keys.strict_lookup(ships, current, {"client_id": "client_id"}, "client_key", "client")
    outcome = F.when(F.col("client_matches") == 1, F.lit("found")).when(F.col("client_matches") == 0, F.lit("P0002")).otherwise(
        F.lit("P0003")
    )
    return looked.select(
        "shipment_id", "client_id", F.col("client_matches").cast("bigint").alias("matches"), outcome.alias("outcome"), "client_key"
    )


def append_warehouse_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """A second build on top of a full one, without clearing; summary of the second run."""
    root = scratch_path(spark, "warehouse")
    src = sources(spark, source_dir)
    run_build(spark, src, root, as_of=AS_OF, now=NOW)
    return run_build(spark, src, root, as_of=AS_OF, now=NOW, full_reload=False).summary()


def startup_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load with quarantine, build the warehouse, then store the six reports; rows stored per output."""
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:16]
    root = f"{work_dir(spark)}/cargoscope/refresh/{digest}-{CODE_VERSION}"
    return refresh.startup_refresh(spark, sources(spark, source_dir), root, AS_OF, NOW, source_state(spark, source_dir))


def warehouse_inventory_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory rows keyed to the warehouse dimension and the calendar; rejected rows are stored beside them with their code."""
    src = sources(spark, source_dir, ["warehouse_inventory", "shipment_items"])
    store = TableStore(spark, scratch_path(spark, "inventory_fact"))
    tagged = store.write("tagged_inventory", facts.warehouse_inventory_fact(src["warehouse_inventory"], src["shipment_items"], dwh(spark, source_dir)))
    errors = ["_source_id", "_error_code", "_error_msg", "_error_detail"]
    store.write("inventory_errors", tagged.where("_error_code is not null").select(*[F.col(c).alias(c[1:]) for c in errors]))
    return store.write("warehouse_inventory_fact", tagged.where("_error_code is null").drop(*errors))


# Further reports on the same tables.


def billing_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments that are billed wrongly: not at all, more than once, or to another client."""
    src = sources(spark, source_dir, ["shipments", "invoices"])
    return billing.billing_audit(src["shipments"], src["invoices"], AS_OF)


def late_payment_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each invoice of the current year is to be paid late."""
    src = sources(spark, source_dir, ["shipments", "invoices"])
    return billing.late_payment_risk(src["invoices"], src["shipments"], dt.date(AS_OF.year, 1, 1))


def faster_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fastest way between any two cities, and the hours that shipments on slower routes would save."""
    src = sources(spark, source_dir, ["routes", "shipments"])
    return connections.faster_connections(src["routes"], src["shipments"])


def overdue_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combinations of shipment traits that recur among overdue invoices, and how much each raises the overdue rate."""
    return patterns.overdue_patterns(dwh(spark, source_dir), sources(spark, source_dir, ["shipment_items"])["shipment_items"])


def client_value_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every client scored by how recently, how often and for how much it ships."""
    return patterns.client_value_segments(dwh(spark, source_dir), AS_OF)


def unusual_shipment_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which a warehouse or the company shipped far more or less than its season explains."""
    return patterns.unusual_shipment_months(dwh(spark, source_dir), AS_OF)


def late_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery events that arrived after younger ones, per day and employee, with their delays."""
    return analytics.late_event_report(sources(spark, source_dir, ["delivery_events"])["delivery_events"])


def warehouse_stock_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items on hand per warehouse and day, from inventory store and removal times."""
    return analytics.warehouse_stock_levels(sources(spark, source_dir, ["warehouse_inventory"])["warehouse_inventory"])


def delivery_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments, weight and punctuality per month, quarter and year, with their changes."""
    return trends.delivery_scorecard(dwh(spark, source_dir))


def client_retention_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active, new, regained and lost clients per month, quarter and year."""
    return trends.client_retention_by_period(dwh(spark, source_dir))


def client_balances_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each client owes per currency and month, rolled forward."""
    return trends.client_balances_by_month(sources(spark, source_dir, ["invoices"])["invoices"])


def delivery_stage_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours between consecutive delivery events, per pair of event types."""
    return trends.delivery_stage_times(sources(spark, source_dir, ["delivery_events"])["delivery_events"])


def client_revision_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Optimistic revision outcomes per revision source."""
    src = sources(spark, source_dir, ["client_accounts", "account_revisions"])
    return mutate.revision_audit(src["client_accounts"], src["account_revisions"])
