"""Shared pieces of the corpus operators: stored steps, ordered totals, text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.session import scratch_path

#: ASCII white space as a Java pattern: space, and tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
#: A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter alone."""
    return F.translate(text, _UPPER, _UPPER.lower())


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a DataFrame into the session's shared work folder and read it back.

    The written table cuts the lineage, survives lost executors, and fixes the
    values of expressions that depend on how rows were partitioned.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def has_repeats(df: DataFrame, key: str) -> bool:
    return not df.groupBy(key).count().where("count > 1").isEmpty()


def smallest_rows(df: DataFrame, key: str) -> DataFrame:
    """The smallest row of each key."""
    rest = [c for c in df.columns if c != key]
    smallest = df.groupBy(key).agg(F.min(F.struct(*rest)).alias("_row"))
    return smallest.select(key, *[F.col("_row")[c].alias(c) for c in rest])


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """The input if `key` is unique, else the smallest row of each key.

    Uniqueness is tested on the key column alone, so wide rows are only
    shuffled when there are repeats to remove.
    """
    return smallest_rows(df, key) if has_repeats(df, key) else df


def in_order(df: DataFrame, order: Sequence[str | Column], size: str | None = None) -> DataFrame:
    """Add `position` (0, 1, ... in the given order) and, with `size`, `before` (sizes of all earlier rows).

    Rows are range-partitioned on the order and numbered inside each range;
    only one total per range meets in a single task. Rows that tie in every
    ordering column are numbered in any order.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ordered")
    inside = Window.partitionBy("_range").orderBy(*order)
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    amounts = {"position": F.lit(1).cast("long"), **({"before": F.col(size)} if size else {})}
    totals = ranged.groupBy("_range").agg(*[F.sum(v).alias(f"_{k}") for k, v in amounts.items()])
    starts = totals.select(F.col("_range"), *[F.coalesce(F.sum(f"_{k}").over(ranges), F.lit(0)).alias(f"_{k}") for k in amounts])
    numbered = ranged.select("*", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(k) for k, v in amounts.items()])
    placed = numbered.join(F.broadcast(starts), "_range")  # one row for each shuffle partition
    return placed.select(*df.columns, *[(F.col(k) + F.col(f"_{k}")).alias(k) for k in amounts])
