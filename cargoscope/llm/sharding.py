"""Deal rows into shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone: no table of
ring positions is kept. When shards are appended, the only rows that move are
those that go to the new shards, which is the smallest share that keeps the
shards even.

The key's pseudo-random numbers come from XXH64 of the key and the step, so the
whole computation stays in built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoscope.llm.common import in_order

#: Jumps tried before the rare keys that need more get as many as there are shards.
_JUMPS = 32


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to shards - 1 of a key.

    The key "jumps" to ever higher shard numbers; the last one below `shards`
    is its place. Rows whose key is null share one shard.
    """

    def jump(at: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(2.0**31)
        further = F.struct(at["next"].alias("shard"), F.floor((at["next"] + 1) / draw).alias("next"))
        return F.when(at["next"] < shards, further).otherwise(at)

    def rest(at: Column) -> Column:
        # each jump goes up by one shard at least, so this many always suffice
        more = F.aggregate(F.sequence(F.lit(_JUMPS), F.lit(_JUMPS + shards)), at, jump)
        return F.when(at["next"] >= shards, at["shard"]).otherwise(more["shard"])

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(_JUMPS - 1)), start, jump, rest).cast("int")


def shard_rows(rows: DataFrame, key: str, shards: int, then: Sequence[str] = ()) -> DataFrame:
    """Rows with `shard` and `slot`, the row's place in its shard (0, 1, ... in key order).

    Slots come from one distributed ordering over (shard, key) and the row
    count of each shard, so no shard is sorted in a single task; columns in
    `then` order rows that share a key, or have none. Repeated rows
    get a slot each. An input without rows gives a result without rows. Columns
    of the input that are named shard or slot are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = in_order(rows.select(*kept, jump_shard(F.col(key), shards).alias("shard")), ["shard", key, *then])
    first = placed.groupBy("shard").agg(F.min("position").alias("_first"))
    with_first = placed.join(F.broadcast(first), "shard")  # as many rows as shards at most
    return with_first.select(*kept, "shard", (F.col("position") - F.col("_first")).alias("slot"))


def document_shards(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Every document's shard, its slot there, and its shard once one more is appended.

    A document's size is the UTF-8 length of its text plus 16 bytes for its
    header; a null text counts as empty. Only these small columns are ordered
    and shuffled, never the texts.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return shard_rows(rows, "doc_id", shards, ["text_crc32"]).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharded_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """The documents with their `shard`, laid out so that each written file holds one shard or a few neighbours.

    The shard follows from the id alone, so repeated ids stay together and rows
    without an id share one shard. Texts may be null, empty or of any length. A
    column named shard is replaced; all others are kept.
    """
    placed = documents.withColumn("shard", jump_shard(F.col("doc_id"), shards))
    return placed.repartitionByRange("shard", "doc_id")
