"""Key handling: surrogate keys, dimension lookups and idempotent inserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.session import cut_lineage

_LOW_BITS = 33  # monotonically_increasing_id keeps the row ordinal in its low 33 bits


def assign_surrogate_keys(
    df: DataFrame,
    order_by: list[str | Column],
    key_name: str,
    start: int | Column = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Number rows start + 1, start + 2, ... without gaps in `order_by` order.

    Keys depend only on the data, never on partitioning: rows are range
    partitioned on the sort key and sorted within each range, so each row's
    position is (rows in earlier ranges) + (ordinal within its range). The
    layout is materialised once so the per-range counts and the positions are
    read from the same partitions; the counts (one row per range) are the
    only data broadcast. No step runs on a single task over the whole input.
    Rows that tie on every sort column must be exact copies for the numbering
    to be reproducible; pass enough columns to make the order total.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ordered = (
        df.repartitionByRange(n, *[c.asc_nulls_first() for c in cols])
        .sortWithinPartitions(*[c.asc_nulls_first() for c in cols])
        .withColumn("_rowid", F.monotonically_increasing_id())
    )
    ordered = cut_lineage(ordered)
    ranged = ordered.withColumn("_range", F.shiftright("_rowid", _LOW_BITS)).withColumn(
        "_pos", F.col("_rowid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1)) + 1
    )
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(key_name, (start_col + F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_rowid", "_range", "_pos", "_offset")
    )


def strict_lookup(
    df: DataFrame,
    dim: DataFrame,
    on: dict[str, str],
    key: str,
    prefix: str,
) -> DataFrame:
    """Attach `{prefix}_matches` (0, 1 or more) and `{prefix}_key` (the single match, else NULL).

    The dimension is reduced to one row per lookup value before the join, so
    rows are never multiplied however many dimension rows share a value.
    `on` maps columns of `df` to columns of `dim`.
    """
    grouped = dim.groupBy(*[F.col(d).alias(f"_{prefix}_{s}") for s, d in on.items()]).agg(
        F.count(F.lit(1)).alias(f"_{prefix}_n"), F.min(key).alias(f"_{prefix}_min")
    )
    cond = [df[s] == grouped[f"_{prefix}_{s}"] for s in on]
    joined = df.join(grouped, cond, "left")
    n = F.coalesce(F.col(f"_{prefix}_n"), F.lit(0))
    return (
        joined.withColumn(f"{prefix}_matches", n)
        .withColumn(f"{prefix}_key", F.when(n == 1, F.col(f"_{prefix}_min")))
        .drop(*[f"_{prefix}_{s}" for s in on], f"_{prefix}_n", f"_{prefix}_min")
    )


def optional_lookup(df: DataFrame, dim: DataFrame, on: dict[str, str], key: str, alias: str) -> DataFrame:
    """Attach the smallest matching dimension key as `alias`, NULL if none; never multiplies rows."""
    grouped = dim.groupBy(*[F.col(d).alias(f"_{alias}_{s}") for s, d in on.items()]).agg(
        F.min(key).alias(alias)
    )
    cond = [df[s] == grouped[f"_{alias}_{s}"] for s in on]
    return df.join(grouped, cond, "left").drop(*[f"_{alias}_{s}" for s in on])


def insert_if_absent(existing: DataFrame | None, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `incoming` whose natural key is not in `existing`, one per key.

    The caller appends them; existing rows and their keys stay untouched, so
    repeating the insert adds nothing.
    """
    fresh = incoming.dropDuplicates(keys)
    if existing is None:
        return fresh
    return fresh.join(existing.select(*keys), keys, "left_anti")
