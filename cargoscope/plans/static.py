"""The four static warehouse lookups: vehicle types, roles, statuses and the calendar.

Their rows are fixed by the warehouse design, not drawn from the data, so a
value outside the lists in the operational tables adds no row and moves no
key. Seeding inserts only rows whose natural key is absent, so it is safe to
repeat, and a warehouse reload never clears these tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoscope.functions.dates import date_key
from cargoscope.plans.concurrent import run_together
from cargoscope.schema import EMPLOYEE_ROLES, INVOICE_STATUSES, SHIPMENT_STATUSES, VEHICLE_TYPES
from cargoscope.sources.store import TableStore

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

STATIC_LOOKUPS = ["dim_vehicle_type", "dim_employee_role", "dim_status", "dim_date"]
NATURAL_KEYS = {
    "dim_vehicle_type": ["type_name"],
    "dim_employee_role": ["role_name"],
    "dim_status": ["domain", "status_name"],
    "dim_date": ["full_date"],
}


def _numbered(spark: SparkSession, values: list[str], key: str, name: str) -> DataFrame:
    arr = F.array(*[F.lit(v) for v in values])
    return spark.range(1).select(F.posexplode(arr).alias("pos", name)).select(
        (F.col("pos") + 1).cast("bigint").alias(key), name
    )


def dim_vehicle_type(spark: SparkSession) -> DataFrame:
    """truck, van, motorcycle, trailer with keys 1 to 4."""
    return _numbered(spark, VEHICLE_TYPES, "vehicle_type_key", "type_name")


def dim_employee_role(spark: SparkSession) -> DataFrame:
    """driver, manager, dispatcher, warehouse_worker with keys 1 to 4."""
    return _numbered(spark, EMPLOYEE_ROLES, "role_key", "role_name")


def dim_status(spark: SparkSession) -> DataFrame:
    """Shipment statuses keyed 1-5, then invoice statuses keyed 6-9; look up by (domain, name)."""
    pairs = [("shipment", s) for s in SHIPMENT_STATUSES] + [("invoice", s) for s in INVOICE_STATUSES]
    arr = F.array(*[F.struct(F.lit(d).alias("domain"), F.lit(s).alias("status_name")) for d, s in pairs])
    return spark.range(1).select(F.posexplode(arr).alias("pos", "s")).select(
        (F.col("pos") + 1).cast("bigint").alias("status_key"), "s.domain", "s.status_name"
    )


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day in [start, end]. Sunday is day 0; ISO week with calendar year."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    d = F.col("full_date")
    dow = (F.dayofweek(d) - 1).cast("smallint")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        F.dayofyear(d).cast("smallint").alias("day_of_year"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        F.month(d).cast("smallint").alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
        dow.isin(0, 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def static_lookup_rows(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "dim_vehicle_type": dim_vehicle_type(spark),
        "dim_employee_role": dim_employee_role(spark),
        "dim_status": dim_status(spark),
        "dim_date": dim_date(spark),
    }


def seed_static_lookups(spark: SparkSession, store: TableStore) -> DataFrame:
    """Insert absent lookup rows; returns (table_name, row_count, inserted) per lookup.

    New and existing rows of all four lookups are counted in one job; only
    lookups that gain rows are rewritten, and their new versions are
    committed together.
    """
    current = store.current_paths()
    existing = {n: spark.read.parquet(current[n]) for n in STATIC_LOOKUPS if n in current}
    # The fixed rows are distinct by construction, so only the anti-join against
    # stored rows is needed, not a de-duplicating shuffle.
    fresh = {
        n: rows if n not in existing else rows.join(existing[n].select(*NATURAL_KEYS[n]), NATURAL_KEYS[n], "left_anti")
        for n, rows in static_lookup_rows(spark).items()
    }
    tally = reduce(
        DataFrame.unionByName,
        [fresh[n].select(F.lit(n).alias("t"), F.lit(1).alias("new"), F.lit(0).alias("old")) for n in STATIC_LOOKUPS]
        + [existing[n].select(F.lit(n).alias("t"), F.lit(0).alias("new"), F.lit(1).alias("old")) for n in existing],
    )
    counts = {r["t"]: (r["new"], r["old"]) for r in tally.groupBy("t").agg(F.sum("new").alias("new"), F.sum("old").alias("old")).collect()}
    written = {n: store.new_version_path(n) for n in STATIC_LOOKUPS if counts.get(n, (0, 0))[0]}

    def write(n: str) -> None:
        combined = fresh[n] if n not in existing else existing[n].unionByName(fresh[n])
        combined.write.mode("overwrite").parquet(written[n])

    run_together({n: (lambda n=n: write(n)) for n in written})
    store.commit_many(written)
    rows = [(n, int(sum(counts.get(n, (0, 0)))), int(counts.get(n, (0, 0))[0])) for n in STATIC_LOOKUPS]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, inserted bigint")


def load_static_lookups(store: TableStore, row_counts: dict[str, int] | None = None, names: Iterable[str] = STATIC_LOOKUPS) -> dict[str, DataFrame]:
    """The stored lookups; fails if any is missing or empty, before anything changes.

    `row_counts` (from seeding) saves a scan per lookup when known.
    """
    paths = store.current_paths()
    out = {}
    for name in names:
        if name not in paths:
            raise RuntimeError(f"static lookup {name} is missing; seed the lookups first")
        df = store.spark.read.parquet(paths[name])
        empty = (row_counts[name] == 0) if row_counts is not None else df.isEmpty()
        if empty:
            raise RuntimeError(f"static lookup {name} is empty; seed the lookups first")
        out[name] = df
    return out
