"""Mix text sources to target weights.

Each source's words are packed into blocks of fixed length.
Target weights become a number of slots for each source. A slot falls into an
output shard at random, so each shard's counts of the sources are multinomial
draws, while the totals over all shards meet the targets exactly. The slots of
a source walk through a pseudo-random permutation of its block numbers and are
joined to the blocks by number: no block is used again before all were used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.llm.common import SPACE, WORD, in_order, stored

#: Weights by the rank of the source's name, repeating.
WEIGHTS = (3, 1, 2)
#: Primes of which at least one doesn't divide a source's number of blocks: their product exceeds 2^63.
_STRIDES = (1_000_003, 1_000_033, 1_000_037, 1_000_039)
#: Slots that one generated row stands for.
_CHUNK = 65_536
#: Words in a bin, about.
_BIN_WORDS = 65_536


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source: columns source, source_size, rank, target.

    `sizes` has a row (source, source_size) for each source. Targets share
    `share` times all words by weight. None exceeds `most` times its source's
    size; what is cut off goes to the others by weight. With sources sorted by
    the level at which they fill up, that level for the sources that don't is
    the largest quotient of the words and weights left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rank = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), (F.pmod(F.col("rank"), F.lit(len(WEIGHTS))) + 1).cast("int"))
    cap = F.col("source_size") * most
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), "rank")
    full = F.coalesce(F.sum("_cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    ranked = sizes.select("source", "source_size", rank.alias("rank")).withColumns({"_weight": weight, "_cap": cap})
    levels = ranked.withColumn("_level", (F.sum("source_size").over(everything) * share - full) / weights_left)
    target = F.least(F.col("_cap"), F.col("_weight") * F.max("_level").over(everything))
    return levels.select("source", "source_size", "rank", target.alias("target"))


def permuted(slot: Column, blocks: Column, source: Column) -> Column:
    """Block number of a slot: a pseudo-random permutation of 0 to blocks - 1, another for each source."""
    turned = [F.lit(p).cast("long") for p in _STRIDES]
    stride = F.element_at(F.filter(F.array(*turned), lambda p: blocks % p != 0), 1)
    return F.pmod(F.pmod(slot, blocks) * stride + F.pmod(F.xxhash64(source), blocks), blocks)


def draw_slots(sources: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """All slots of the mix: shard, rank (of the source), slot, block.

    `sources` has rank, slots (how many to fill) and blocks. Slots are
    generated in chunks that are spread over the cluster, so a large source
    isn't expanded in one task.
    """
    chunks = sources.where("slots > 0").select(
        "rank", "slots", "blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(slots - 1) div {_CHUNK}"))).alias("chunk")
    )
    first = F.col("chunk") * _CHUNK
    last = F.least(first + (_CHUNK - 1), F.col("slots") - 1)
    partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a stated number isn't lowered for small rows
    slots = chunks.repartition(partitions, "rank", "chunk").select("rank", "blocks", F.explode(F.sequence(first, last)).alias("slot"))
    shard = F.pmod(F.xxhash64(F.lit(seed), "rank", "slot"), F.lit(shards)).cast("int")
    return slots.select(shard.alias("shard"), "rank", "slot", permuted(F.col("slot"), F.col("blocks"), F.col("rank")).alias("block"))


def _placed(documents: DataFrame, sources: DataFrame, *more: str) -> DataFrame:
    """Documents with words, by source and bin: rank, bin, doc_id, size, mark.

    A source's documents are dealt into bins by their id and text. Each bin is
    packed by itself, so that no source is ordered as a whole.
    """
    mine = documents["source"].eqNullSafe(sources["source"])
    chosen = F.pmod(F.xxhash64("doc_id", "mark"), "bins")  # the stored table's size tells Spark whether sources may be broadcast
    return documents.where("size > 0").join(sources, mine).select("rank", chosen.alias("bin"), "doc_id", "size", "mark", *more)


def _starts() -> Column:
    """Number of words before a document in its bin. Documents that tie are copies of each other."""
    earlier = Window.partitionBy("rank", "bin").orderBy("doc_id", "size", "mark").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start")


def _with_sizes(documents: DataFrame, *more: str) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("mark"), *more)


def _planned(sized: DataFrame, block_words: int, shards: int) -> tuple[DataFrame, DataFrame]:
    """The sources with their targets and bins, and the slots of the mix with the blocks that fill them.

    Blocks are numbered through a source's bins; the last block of a bin may be
    shorter than the others.
    """
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    bins = F.greatest(F.ceil(F.col("source_size") / _BIN_WORDS), F.lit(1)).alias("bins")
    sources = stored(source_targets(sizes).select("*", bins), "sources")
    binned = _placed(sized, sources).groupBy("rank", "bin").agg(F.ceil(F.sum("size") / block_words).alias("size"))
    binned = stored(in_order(binned, ["rank", "bin"], "size"), "bins")
    totals = binned.groupBy("rank").agg(F.min("before").alias("first"), F.sum("size").alias("blocks"))
    wanted = F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")
    totals = stored(sources.join(totals, "rank").select("rank", "first", "blocks", wanted.alias("slots")), "slots")
    partitions = int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a few bins stand for many blocks
    numbered = binned.repartition(partitions, "rank", "bin").join(totals, "rank").select(
        "rank", "bin", F.posexplode(F.sequence(F.col("before") - F.col("first"), F.col("before") - F.col("first") + F.col("size") - 1)).alias("block", "number")
    )
    # slots and blocks are generated from few rows, by which Spark would take their tables for small ones
    slots = draw_slots(totals, shards).withColumnRenamed("block", "number").hint("merge")
    return sources, numbered.join(slots, ["rank", "number"]).select("rank", "bin", "block", "shard", "slot")


def _dealt(sized: DataFrame, sources: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """The mix: shard, slot, rank, bin, parts (of the slot's block, in order: start of the document, words, text if given).

    Documents and slots meet in their bins, so texts are shuffled once.
    """
    text = [c for c in sized.columns if c == "text"]
    both = _placed(sized, sources, *text).unionByName(slots.withColumn("size", F.lit(0).cast("long")), allowMissingColumns=True)
    rows = both.repartition("rank", "bin").select("rank", "bin", "size", *text, "block", "shard", "slot", _starts())
    end = F.col("start") + F.col("size")
    numbers = F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))

    def part(block: Column, words: Column) -> Column:
        first = F.greatest(F.col("start"), block * block_words)
        n = F.least(end, (block + 1) * block_words) - first
        cut = [F.array_join(F.slice(words, (first - F.col("start") + 1).cast("int"), n.cast("int")), " ").alias("text")] if text else []
        return F.struct(block.cast("int").alias("block"), F.struct("start", n.alias("words"), *cut).alias("part"), F.lit(None).cast(use).alias("use"))

    use = "struct<shard: int, slot: bigint>"
    words = F.filter(F.split("text", f"{SPACE}+"), lambda w: w != "") if text else F.lit(0)
    # one evaluation of the words for all blocks
    parts = F.element_at(F.transform(F.array(words), lambda ws: F.transform(numbers, lambda b: part(b, ws))), 1)
    nothing = F.lit(None).cast(f"struct<start: bigint, words: bigint{', text: string' if text else ''}>")
    slot = F.array(F.struct("block", nothing.alias("part"), F.struct("shard", "slot").cast(use).alias("use")))
    cut = rows.select("rank", "bin", F.explode(F.when(F.col("slot").isNull(), parts).otherwise(slot)).alias("cut")).select("rank", "bin", "cut.*")
    blocks = cut.groupBy("rank", "bin", "block").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.collect_list("use").alias("uses"))
    return blocks.select("rank", "bin", "parts", F.explode("uses").alias("use")).select("use.*", "rank", "bin", "parts")


def mixed_blocks(documents: DataFrame, block_words: int = 64, shards: int = 64) -> DataFrame:
    """The mix itself, a row for each slot: shard, slot (its number in the source), source, text (a block's words).

    A source's documents are packed in bins; the last block of a bin can be
    shorter than the others.
    """
    sources, slots = _planned(stored(_with_sizes(documents), "sizes"), block_words, shards)
    mix = _dealt(_with_sizes(documents, "text"), sources, slots, block_words)
    return mix.join(sources, "rank").select("shard", "slot", "source", F.array_join("parts.text", " ").alias("text"))


def _taken(documents: DataFrame, block_words: int, shards: int, texts: bool) -> DataFrame:
    sized = stored(_with_sizes(documents), "sizes")
    sources, slots = _planned(sized, block_words, shards)
    mix = _dealt(_with_sizes(documents, "text") if texts else sized, sources, slots, block_words)
    mix = stored(mix, "mix", compression="zstd") if texts else mix
    taken = mix.select("rank", "bin", F.explode("parts").alias("part")).groupBy("rank", "bin", "part.start").agg(F.sum("part.words").alias("taken"))
    rows = _placed(sized, sources).select("rank", "doc_id", "size", "mark", "bin", _starts())
    none = sized.where("size = 0").join(sources, sized["source"].eqNullSafe(sources["source"])).select("rank", "doc_id", "size", "mark")
    counted = rows.join(taken, ["rank", "bin", "start"], "left").drop("bin", "start").unionByName(none, allowMissingColumns=True)
    return counted.join(sources, "rank").select("doc_id", "mark", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mix_documents(documents: DataFrame, block_words: int = 64, shards: int = 64) -> DataFrame:
    """How many words of each document the mix takes: doc_id, size, source_size, target, taken.

    The mix is dealt and stored, and the words are counted in it. A document's
    size is its number of words (null text: none). Documents are packed by
    source and id, so repeated runs give the same mix. Documents without words
    take none. Documents without a source form a source of their own. Each row
    counts by itself, also if it repeats another or has no id. Other columns of
    the input are ignored.
    """
    return _taken(documents, block_words, shards, True).drop("mark")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as whole documents: a document comes as often as the mix takes its words, none to twice.

    Where that isn't a whole number, chance decides, drawn from the document's
    id and text, so that each source's words come near its target. Rows equal
    in both share what the mix takes of them, each with a draw of its own.
    Documents without words are left out. All columns are kept.
    """
    share = F.sum(F.col("taken") / F.col("size")) / F.count("*")
    times = _taken(documents, 64, 64, False).where("size > 0").groupBy(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"))
    times = times.agg(share.alias("_share"), F.count("*").alias("_rows")).where("_share > 0")
    repeated = documents.join(times, documents["doc_id"].eqNullSafe(times["_id"]) & (F.xxhash64(documents["text"]) == times["_mark"]))
    fixed = F.shiftrightunsigned(F.xxhash64(F.lit("copies"), "_id", "_mark"), 11) / F.lit(2.0**53)
    copies = F.floor(F.col("_share") + F.when(F.col("_rows") == 1, fixed).otherwise(F.rand(7))).cast("int")
    times = repeated.select(*[documents[c] for c in documents.columns], copies.alias("_copies")).where("_copies > 0")
    return times.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copy", "_copies")
