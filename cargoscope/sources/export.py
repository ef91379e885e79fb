"""Export of the warehouse tables to a folder, one sub-folder per table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoscope.plans.concurrent import run_together
from cargoscope.sources.csv import csv_scan, csv_sink


def export_warehouse(spark: SparkSession, tables: dict[str, DataFrame], path: str, fmt: str = "parquet") -> DataFrame:
    """Write each table under its unqualified name; returns (table_name, row_count) as written.

    The error log is not part of `tables` and is never exported. Tables are
    written as concurrent jobs; counts are then read back from what was
    written, all tables in one job (Parquet footers make that cheap), so they
    report the export, not the plan. Nothing is collected to the driver but
    the counts.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported export format {fmt!r}")
    targets = {name: f"{path.rstrip('/')}/{name}" for name in tables}

    def write(name: str) -> None:
        if fmt == "parquet":
            tables[name].write.mode("overwrite").parquet(targets[name])
        else:
            csv_sink(tables[name], targets[name])

    def read_back(name: str) -> DataFrame:
        if fmt == "parquet":
            return spark.read.parquet(targets[name])
        return csv_scan(spark, targets[name], tables[name].schema)

    run_together({name: (lambda name=name: write(name)) for name in tables})
    written = reduce(DataFrame.unionByName, [read_back(name).select(F.lit(name).alias("table_name")) for name in tables])
    got = {r["table_name"]: int(r["n"]) for r in written.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = [(name, got.get(name, 0)) for name in tables]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
