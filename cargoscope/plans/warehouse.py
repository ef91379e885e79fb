"""The warehouse build: nine derived tables, the kept error log and run records.

Layout under the warehouse root (a folder on shared storage):

- ``lookups/``: the four static lookups, versioned, never cleared by a reload.
- ``runs/<run_id>/<step>/``: each step's rows, tagged with their first failure,
  written once. A table is the untagged rows of the folders its run lists.
- ``migration_errors/run_id=<run_id>/``: the rejected rows of one run; the log
  is the union of all run partitions, so a reload never clears it.
- ``_runs/``: JSON run records. A run is current once its final record is
  written. A run that stopped part way is resumed with the same run id,
  skipping the steps whose folders were committed (Spark's ``_SUCCESS``
  marker); since
  every key is a function of the data, the resumed run stores the same
  tables an unbroken run would.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cargoscope.plans import dimensions as D
from cargoscope.plans import facts as FX
from cargoscope.plans.concurrent import run_together
from cargoscope.plans.static import STATIC_LOOKUPS, load_static_lookups, seed_static_lookups
from cargoscope.schema import DEFAULT_CITY, HOME_COUNTRY
from cargoscope.sources.store import TableStore, path_exists

STEPS = [
    "dim_geography",
    "dim_client",
    "dim_warehouse",
    "dim_vehicle",
    "dim_employee",
    "dim_route",
    "fact_shipments",
    "fact_invoices",
    "bridge_shipment_employees",
]
# Steps grouped so that each wave only reads tables of earlier waves; a wave's
# steps run as concurrent Spark jobs.
WAVES = [
    ["dim_geography", "dim_vehicle", "dim_employee"],
    ["dim_client", "dim_warehouse", "dim_route"],
    ["fact_shipments", "fact_invoices"],
    ["bridge_shipment_employees"],
]
WAREHOUSE_TABLES = [
    "dim_date",
    "dim_geography",
    "dim_vehicle_type",
    "dim_employee_role",
    "dim_status",
    "dim_client",
    "dim_warehouse",
    "dim_vehicle",
    "dim_employee",
    "dim_route",
    "fact_shipments",
    "fact_invoices",
    "bridge_shipment_employees",
]
SOURCE_TABLE = {
    "dim_geography": "public.clients/warehouses/routes",
    "dim_client": "public.client_accounts",
    "dim_warehouse": "public.warehouses",
    "dim_vehicle": "public.vehicles",
    "dim_employee": "public.employees",
    "dim_route": "public.routes",
    "fact_shipments": "public.shipments",
    "fact_invoices": "public.invoices",
    "bridge_shipment_employees": "public.delivery_events",
}
COLUMNS = {
    "dim_geography": ["geography_key", "city", "country"],
    "dim_client": [
        "client_key", "client_id", "company_name", "contact_name", "email", "phone",
        "geography_key", "valid_from", "valid_to", "is_current", "scd_version",
    ],
    "dim_warehouse": ["warehouse_key", "name", "geography_key", "capacity_m3"],
    "dim_vehicle": ["vehicle_key", "plate_number", "model", "vehicle_type_key", "capacity_kg", "capacity_m3", "manufacture_year"],
    "dim_employee": ["employee_key", "full_name", "role_key", "hired_date"],
    "dim_route": ["route_key", "name", "origin_geography_key", "dest_geography_key", "distance_km", "estimated_hours"],
    "fact_shipments": [
        "shipment_fact_id", "shipment_id", "client_key", "vehicle_key", "route_key", "origin_warehouse_key",
        "dest_warehouse_key", "status_key", "scheduled_date_key", "delivered_date_key", "total_weight_kg",
        "total_volume_m3", "item_count", "declared_value_total", "distance_km", "days_in_transit",
    ],
    "fact_invoices": [
        "invoice_fact_id", "invoice_id", "shipment_id", "client_key", "issued_date_key", "due_date_key",
        "paid_date_key", "status_key", "amount", "days_to_pay", "days_overdue",
    ],
    "bridge_shipment_employees": ["shipment_fact_id", "shipment_id", "employee_key", "role_key", "event_count"],
}
ERROR_LOG_SCHEMA = T.StructType(
    [
        T.StructField("error_id", T.LongType()),
        T.StructField("migrated_at", T.TimestampNTZType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("error_msg", T.StringType()),
        T.StructField("error_detail", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)
ERROR_LOG_COLUMNS = [
    "error_id", "run_id", "migrated_at", "source_table", "source_id", "target_table", "error_code", "error_msg", "error_detail",
]
_RUN_SCHEMA = "seq long, run_id string, mode string, now string, status string, tables string, summary string, origin string"


@dataclass
class Warehouse:
    """A built warehouse: the 13 tables, the error log, and the run that made them."""

    spark: SparkSession
    root: str
    run_id: str
    table_paths: dict[str, list[str]]
    lookups: dict[str, DataFrame]
    summary_rows: list[tuple[str, int, int]] = field(default_factory=list)

    def table(self, name: str) -> DataFrame:
        if name in self.lookups:
            return self.lookups[name]
        if name == "migration_errors":
            return read_error_log(self.spark, self.root)
        return _read_step(self.spark, self.table_paths[name], name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE_TABLES}

    def summary(self) -> DataFrame:
        return self.spark.createDataFrame(self.summary_rows, "target_table string, rows_inserted bigint, errors_logged bigint")

    def errors(self) -> DataFrame:
        """This run's rows of the error log."""
        return self.table("migration_errors").filter(F.col("run_id") == self.run_id)


def _read_step(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    return spark.read.parquet(*paths).filter(F.col("_error_code").isNull()).select(*COLUMNS[name])


def _records(spark: SparkSession, path: str, schema: str) -> list[dict]:
    try:
        return [r.asDict() for r in spark.read.schema(schema).json(path).collect()]
    except AnalysisException:
        return []


def _append_record(spark: SparkSession, path: str, schema: str, row: tuple) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").json(path)


def read_error_log(spark: SparkSession, root: str) -> DataFrame:
    """The kept error log across all runs, in its declared column order."""
    try:
        log = spark.read.schema(ERROR_LOG_SCHEMA).parquet(f"{root}/migration_errors")
    except AnalysisException:
        log = spark.createDataFrame([], ERROR_LOG_SCHEMA)
    return log.select(*ERROR_LOG_COLUMNS)


def latest_run(spark: SparkSession, root: str, source_state: str | None = None) -> dict | None:
    """The record of the latest finished run, with `source_state` of the latest that was given it."""
    runs = _records(spark, f"{root}/_runs", _RUN_SCHEMA)
    same = lambda r: source_state is None or r["origin"].partition("/")[0] == source_state
    done = sorted((r for r in runs if r["status"] == "done" and same(r)), key=lambda r: r["seq"])
    return done[-1] if done else None


def open_warehouse(spark: SparkSession, root: str, source_state: str | None = None) -> Warehouse | None:
    """The warehouse as its latest finished run (see `latest_run`) left it, or None."""
    run = latest_run(spark, root, source_state)
    if run is None:
        return None
    lookups = load_static_lookups(TableStore(spark, f"{root}/lookups"))
    summary = [tuple(x) for x in json.loads(run["summary"])]
    return Warehouse(spark, root, run["run_id"], json.loads(run["tables"]), lookups, summary)


def build_warehouse(
    spark: SparkSession,
    src: dict[str, DataFrame],
    root: str,
    as_of: dt.date = dt.date(2026, 6, 1),
    home_country: str = HOME_COUNTRY,
    default_city: str = DEFAULT_CITY,
    full_reload: bool = True,
    now: dt.datetime | None = None,
    source_state: str = "",
) -> Warehouse:
    """Build (or, with full_reload=False, extend) the warehouse from operational tables.

    Seeds the static lookups if absent and fails before any change if one is
    empty. Runs the nine steps in dependency waves under one run id; every
    source row is either stored or logged once with its first failure.

    A stopped run under `root` is resumed if it was given the same
    `source_state` and, when extending, started from the same finished run;
    otherwise the build starts anew.
    """
    lookup_store = TableStore(spark, f"{root}/lookups")
    stored = [n for n in STATIC_LOOKUPS if n in lookup_store.current_paths()]
    lookups = load_static_lookups(lookup_store, names=stored)
    if len(stored) < len(STATIC_LOOKUPS):
        seeded = {r["table_name"]: r["row_count"] for r in seed_static_lookups(spark, lookup_store).collect()}
        lookups = load_static_lookups(lookup_store, seeded)

    mode = "reload" if full_reload else "append"
    runs = _records(spark, f"{root}/_runs", _RUN_SCHEMA)
    finished = {r["run_id"] for r in runs if r["status"] == "done"}
    base = latest_run(spark, root)
    origin = f"{source_state}/{base['run_id'] if base and not full_reload else ''}"
    unfinished = sorted(
        (r for r in runs if r["status"] == "started" and r["run_id"] not in finished and (r["mode"], r["origin"]) == (mode, origin)),
        key=lambda r: r["seq"],
    )
    if unfinished:
        run_id, now = unfinished[-1]["run_id"], dt.datetime.fromisoformat(unfinished[-1]["now"])
    else:
        run_id = str(uuid.uuid4())
        now = now or dt.datetime.now().replace(microsecond=0)
        _append_record(spark, f"{root}/_runs", _RUN_SCHEMA, (len(runs), run_id, mode, now.isoformat(), "started", "{}", "[]", origin))

    existing_paths: dict[str, list[str]] = {}
    if not full_reload and base is not None:
        existing_paths = json.loads(base["tables"])

    dwh: dict[str, DataFrame] = dict(lookups)
    paths: dict[str, list[str]] = {}

    def existing(name: str) -> DataFrame | None:
        return _read_step(spark, existing_paths[name], name) if name in existing_paths else None

    def max_key(name: str, key: str) -> int:
        df = existing(name)
        if df is None:
            return 0
        top = df.agg(F.max(key)).collect()[0][0]
        return int(top or 0)

    def run_step(step: str) -> None:
        step_path = f"{root}/runs/{run_id}/{step}"
        if not path_exists(spark, f"{step_path}/_SUCCESS"):
            tagged = _step_plan(step, src, dwh, existing, max_key, as_of, home_country, default_city)
            tagged.write.mode("overwrite").parquet(step_path)

    for wave in WAVES:
        run_together({step: (lambda step=step: run_step(step)) for step in wave})
        for step in wave:
            paths[step] = existing_paths.get(step, []) + [f"{root}/runs/{run_id}/{step}"]
            dwh[step] = _read_step(spark, paths[step], step)

    stats = reduce(
        DataFrame.unionByName,
        [spark.read.parquet(f"{root}/runs/{run_id}/{s}").select(F.lit(s).alias("step"), "_error_code") for s in STEPS],
    ).groupBy("step").agg(F.count(F.lit(1)).alias("n"), F.count("_error_code").alias("e"))
    by_step = {r["step"]: (int(r["n"] - r["e"]), int(r["e"])) for r in stats.collect()}
    summary = [(f"dwh.{s}", *by_step.get(s, (0, 0))) for s in STEPS]

    log_rejects(spark, root, run_id, now, [(s, f"{root}/runs/{run_id}/{s}") for s in STEPS])
    _append_record(
        spark,
        f"{root}/_runs",
        _RUN_SCHEMA,
        (len(runs) + 1, run_id, mode, now.isoformat(), "done", json.dumps(paths), json.dumps(summary), origin),
    )
    return Warehouse(spark, root, run_id, paths, lookups, summary)


def _step_plan(step, src, dwh, existing, max_key, as_of, home_country, default_city) -> DataFrame:
    if step == "dim_geography":
        rows = D.dim_geography(src["client_accounts"], src["warehouses"], src["routes"], home_country, existing("dim_geography"))
        return rows.select(*rows.columns, *[F.lit(None).cast("string").alias(c) for c in D.ERROR_COLUMNS])
    if step == "dim_client":
        return D.dim_client(src["client_accounts"], dwh["dim_geography"], default_city, max_key("dim_client", "client_key"))
    if step == "dim_warehouse":
        return D.dim_warehouse(src["warehouses"], dwh["dim_geography"], existing("dim_warehouse"))
    if step == "dim_vehicle":
        return D.dim_vehicle(src["vehicles"], dwh["dim_vehicle_type"], existing("dim_vehicle"))
    if step == "dim_employee":
        return D.dim_employee(src["employees"], dwh["dim_employee_role"], existing("dim_employee"))
    if step == "dim_route":
        return D.dim_route(src["routes"], dwh["dim_geography"], home_country, existing("dim_route"))
    if step == "fact_shipments":
        return FX.fact_shipments(src["shipments"], src["shipment_items"], dwh, max_key("fact_shipments", "shipment_fact_id"))
    if step == "fact_invoices":
        return FX.fact_invoices(src["invoices"], dwh, as_of, max_key("fact_invoices", "invoice_fact_id"))
    if step == "bridge_shipment_employees":
        return FX.bridge_shipment_employees(
            src["delivery_events"], src["employees"], dwh, existing("bridge_shipment_employees")
        )
    raise ValueError(step)


def log_rejects(spark: SparkSession, root: str, run_id: str, now: dt.datetime, steps: list[tuple[str, str]]) -> None:
    """Append this run's rejected rows to the log, numbered (with gaps) after earlier runs' largest error_id."""
    parts = [
        spark.read.parquet(path)
        .filter(F.col("_error_code").isNotNull())
        .select(
            F.lit(SOURCE_TABLE[step]).alias("source_table"),
            F.col("_source_id").alias("source_id"),
            F.lit(f"dwh.{step}").alias("target_table"),
            F.col("_error_code").alias("error_code"),
            F.col("_error_msg").alias("error_msg"),
            F.col("_error_detail").alias("error_detail"),
        )
        for step, path in steps
    ]
    errors = reduce(DataFrame.unionByName, parts)
    earlier = read_error_log(spark, root).filter(F.col("run_id") != run_id)
    start = int(earlier.agg(F.max("error_id")).collect()[0][0] or 0)
    out = errors.select(
        (F.monotonically_increasing_id() + start + 1).alias("error_id"),
        F.lit(now).cast("timestamp_ntz").alias("migrated_at"),
        "source_table",
        "source_id",
        "target_table",
        "error_code",
        "error_msg",
        "error_detail",
    )
    out.write.mode("overwrite").parquet(f"{root}/migration_errors/run_id={run_id}")


def errors_by_run(log: DataFrame, run_id: str, target_table: str | None = None) -> DataFrame:
    """Error counts of one run by target table and code, optionally for one table."""
    rows = log.filter(F.col("run_id") == run_id)
    if target_table is not None:
        rows = rows.filter(F.col("target_table") == target_table)
    return rows.groupBy("target_table", "error_code").agg(F.count(F.lit(1)).alias("error_count"))
