"""Reading the operational tables with declared schemas, and telling whether their files changed."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cargoscope.operators.integrity import typed_rows
from cargoscope.schema import ACCOUNT_REVISIONS_SCHEMA, LOAD_ORDER, TABLES
from cargoscope.sources.csv import BAD_FIELDS, csv_scan, csv_text_scan

log = logging.getLogger(__name__)


def table_path(base_path: str, name: str) -> str:
    return f"{base_path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """One operational table, columns bound by name to the declared types."""
    schema = ACCOUNT_REVISIONS_SCHEMA if name == "account_revisions" else TABLES[name].schema
    return spark.read.schema(schema).parquet(table_path(base_path, name))


def read_tables(spark: SparkSession, base_path: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The named operational tables (all ten by default) as a name -> DataFrame map."""
    return {name: read_table(spark, base_path, name) for name in (names or LOAD_ORDER)}


def read_csv_tables(spark: SparkSession, folder: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The same tables from the order system's CSV files, `<table>.csv`, columns bound by position."""
    return {name: csv_scan(spark, f"{folder.rstrip('/')}/{name}.csv", TABLES[name].schema) for name in (names or LOAD_ORDER)}


def read_text_tables(spark: SparkSession, folder: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The same from CSV files, read as text and typed value by value; see `typed_rows`."""
    text = {name: csv_text_scan(spark, f"{folder.rstrip('/')}/{name}.csv", TABLES[name].column_names) for name in (names or LOAD_ORDER)}
    return {name: typed_rows(rows, TABLES[name], BAD_FIELDS) for name, rows in text.items()}


def readable_tables(read: Callable[[SparkSession, str, list[str]], dict[str, DataFrame]], spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """What `read` can open of the ten tables, each by itself; the others are logged and left out."""
    found = {}
    for name in LOAD_ORDER:
        try:
            found |= read(spark, folder, [name])
        except AnalysisException:
            log.exception("cannot open table %s in %s", name, folder)
    return found


def source_state(spark: SparkSession, base_path: str, names: list[str] | None = None) -> str:
    """A digest of the tables' file names, sizes and times of change; the files' contents aren't read."""
    paths = [table_path(base_path, name) for name in (names or LOAD_ORDER)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return hashlib.sha1(repr(tuple(files.agg(F.count("*"), F.sum(each)).first())).encode()).hexdigest()[:12]


def key_high_water(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and largest first-column value per table, NULL for an empty table.

    New keys continue after max_id. Each table costs one scan with a partial
    aggregate; only one row per table reaches the driver's result.
    """
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), F.max(F.col(key).cast("bigint")).alias("max_id")).select(
                F.lit(name).alias("table_name"), "row_count", "max_id"
            )
        )
    return reduce(DataFrame.unionByName, parts)
