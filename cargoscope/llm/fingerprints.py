"""Document fingerprints that are sums over paragraphs.

Every paragraph (line) is hashed to a wide vector, and a document's fingerprint
is the sum of its paragraphs' vectors, each lane modulo 2^32. So the order of
paragraphs doesn't matter, and a paragraph is inserted or deleted by adding or
subtracting its vector, without reading the rest of the document.

The first four lanes come from hashes of the whole paragraph and decide
equality. The next lane counts its words. The last 64 count, bit by bit, the
one-bits in the hashes of its word pairs; they show how alike two documents
are, whatever their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoscope.llm.common import SPACE, in_order, one_row_per_key, stored

_LOW = 0xFFFFFFFF
#: One bit in each half of a long: two lanes are counted by one addition.
_PAIR = 0x0000000100000001
_EQUAL, _BITS = 4, 32


def paragraph_sums(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Fingerprints of `text` by key: the key columns and `lanes`, an array of longs.

    The last 32 longs hold two lanes each. Works inside the partitions the
    input has when they are by key already.
    """
    paragraphs = texts.select(*keys, F.explode(F.split("text", "\n", -1)).alias("paragraph"))
    split = paragraphs.select(*keys, "paragraph", F.split("paragraph", f"{SPACE}+", -1).alias("words"))
    words = split.select(*keys, "paragraph", "words", F.posexplode("words").alias("at", "word"))
    pairs = words.select(
        *keys,
        F.when(F.col("at") == 0, F.xxhash64(F.lit(1), "paragraph")).otherwise(0).alias("a"),
        F.when(F.col("at") == 0, F.xxhash64(F.lit(2), "paragraph")).otherwise(0).alias("b"),
        F.xxhash64(F.get("words", F.col("at") - 1), "word").alias("h"),
    )
    whole = [F.sum(x) for h in ("a", "b") for x in (F.col(h).bitwiseAND(_LOW), F.shiftrightunsigned(h, 32))]
    bits = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(_PAIR))) for i in range(_BITS)]
    sums = pairs.groupBy(*keys).agg(*[s.alias(f"s{i}") for i, s in enumerate([*whole, F.count("*"), *bits])])
    lanes = [F.col(f"s{i}").bitwiseAND(_LOW) if i <= _EQUAL else F.col(f"s{i}") for i in range(_EQUAL + 1 + _BITS)]
    return sums.select(*keys, F.array(*lanes).alias("lanes"))


def _lanewise(a: Column, b: Column, sign: int) -> Column:
    def lane(x: Column, y: Column) -> Column:
        low = (x.bitwiseAND(_LOW) + sign * y.bitwiseAND(_LOW)).bitwiseAND(_LOW)
        high = (F.shiftrightunsigned(x, 32) + sign * F.shiftrightunsigned(y, 32)).bitwiseAND(_LOW)
        return F.shiftleft(high, 32).bitwiseOR(low)

    return F.zip_with(a, b, lane)


def inserted(document: Column, paragraphs: Column) -> Column:
    """Lanes of a document once paragraphs with the given lanes are added."""
    return _lanewise(document, paragraphs, 1)


def deleted(document: Column, paragraphs: Column) -> Column:
    """Lanes of a document once paragraphs with the given lanes are removed."""
    return _lanewise(document, paragraphs, -1)


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the cosine of two fingerprints' word-pair vectors; 1 for equal fingerprints, 0 if opposed.

    The vectors' 64 entries are one-bits less zero-bits, so unrelated texts
    have a cosine near 0.
    """

    def product(x: Column, y: Column) -> Column:
        n, m = F.element_at(x, _EQUAL + 1), F.element_at(y, _EQUAL + 1)
        balance = lambda bits, count: (2 * bits - count).cast("double")
        low = lambda p, q: balance(p.bitwiseAND(_LOW), n) * balance(q.bitwiseAND(_LOW), m)
        high = lambda p, q: balance(F.shiftrightunsigned(p, 32), n) * balance(F.shiftrightunsigned(q, 32), m)
        terms = F.zip_with(F.slice(x, _EQUAL + 2, _BITS), F.slice(y, _EQUAL + 2, _BITS), lambda p, q: low(p, q) + high(p, q))
        return F.aggregate(terms, F.lit(0.0), lambda done, term: done + term)

    size = F.sqrt(product(a, a)) * F.sqrt(product(b, b))
    cosine = F.when(size > 0, product(a, b) / size).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def as_text(lanes: Column) -> Column:
    return F.array_join(F.transform(lanes, lambda x: F.lower(F.hex(x))), ".")


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The copy's last quarter (rounded down) is replaced by as many characters
    from the start of the next document by doc_id, or all if it has fewer; the
    last document is followed by the first. Null texts are empty; of repeated
    ids the smallest text counts, and a null id is one like any other, before
    all others. Only the quarters travel between documents.
    """
    docs = one_row_per_key(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id")
    docs = docs.withColumn("doc_id", F.struct("doc_id"))  # joins match structs that hold a null, but not nulls
    placed = stored(in_order(docs.select("doc_id", F.length("text").cast("long").alias("n_chars")), ["doc_id"]), "document_order")
    n = placed.count()
    after = placed.select(F.pmod(F.col("position") - 1, F.lit(max(n, 1))).alias("position"), F.col("doc_id").alias("next_id"))
    follows = stored(placed.join(after, "position").select("doc_id", "n_chars", "next_id"), "next_document")

    asked = follows.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), F.expr("int(n_chars div 4)").alias("quarter"))
    heads = docs.join(asked, "doc_id").select(F.col("for_id").alias("doc_id"), F.substring(F.col("text"), F.lit(1), F.col("quarter")).alias("head"))
    kept = F.expr("left(text, length(text) - int(length(text) div 4))")
    both = docs.join(heads, "doc_id").select("doc_id", "text", F.concat(kept, "head").alias("edited"))
    versions = both.select(
        "doc_id",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.explode(F.array(F.struct(F.lit(False).alias("edited"), "text"), F.struct(F.lit(True).alias("edited"), F.col("edited").alias("text")))).alias("version"),
    ).select("doc_id", "edited_sha256", "version.*")
    prints = stored(paragraph_sums(versions, ["doc_id", "edited", "edited_sha256"]), "fingerprints")

    own = prints.where("not edited").select("doc_id", "edited_sha256", "lanes")
    changed = prints.where("edited").select("doc_id", F.col("lanes").alias("edited_lanes"))
    following = prints.where("not edited").select(F.col("doc_id").alias("next_id"), F.col("lanes").alias("next_lanes"))
    return (
        follows.join(own, "doc_id")
        .join(changed, "doc_id")
        .join(following, "next_id")
        .select(
            "doc_id.doc_id",
            "n_chars",
            "edited_sha256",
            as_text(F.col("lanes")).alias("fingerprint"),
            as_text(F.col("edited_lanes")).alias("edited_fingerprint"),
            likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"),
            likeness(F.col("lanes"), F.col("next_lanes")).alias("near_next"),
        )
    )
