"""Find license notices and license texts in texts.

Notices are compared by shingles of five words. Long license texts are cut
into passages, and each passage is a notice. Windows of a text that start with
a shingle of a notice, and are as long, are hashed to MinHash bands; a band
shared with a notice retrieves it as a candidate, and the share of its
shingles that the window really holds decides. A window that shares 0.8 of its
shingles with a notice has two thirds of all their shingles in common. With 20
bands of 2 values it is retrieved with a probability above 0.99999; an
unchanged notice always is.

Many licenses differ in a word or a version only. So where another license has
most of a notice too, a window must also hold what sets the two apart.
"""

from __future__ import annotations

import json
from collections import defaultdict
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoscope.llm.common import SPACE, ascii_lower

#: Notices as projects state them, and license texts, by SPDX expression.
NOTICES = tuple((row["license"], row["text"]) for row in map(json.loads, Path(__file__).with_name("license_texts.jsonl").read_text("utf-8").splitlines()))
WORDS, BANDS, ROWS = 5, 20, 2
#: Shingles of a passage: 23 words.
PASSAGE = 19
#: From this share on, a notice's shingles in another license make the two alike.
ALIKE = 0.6


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order; words are lower-cased (A to Z) and lose punctuation at their ends."""
    plain = F.regexp_replace(ascii_lower(text), r"[.,;:!?()\"']+(?=\s|$)", "")
    words = F.filter(F.split(plain, f"{SPACE}+"), lambda w: w != "")
    hashed = lambda ws: F.transform(
        F.sequence(F.lit(1), F.size(ws) - (WORDS - 1)), lambda i: F.xxhash64(*[F.element_at(ws, i + k) for k in range(WORDS)])
    )
    # one evaluation of the words for all uses below
    return F.element_at(
        F.transform(F.array(words), lambda ws: F.when(F.size(ws) >= WORDS, hashed(ws)).otherwise(F.array().cast("array<bigint>"))), 1
    )


def bands(window: Column) -> Column:
    """MinHash bands of a set of shingles: one hash for each pair of minima, marked with the band's number."""
    least = lambda seed: F.array_min(F.transform(window, lambda h: F.xxhash64(F.lit(seed), h)))
    return F.array(*[F.xxhash64(F.lit(b), *[least(b * ROWS + r) for r in range(ROWS)]) for b in range(BANDS)])


def templates(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """The notices and passages with their shingles, and what sets them apart from each license that is alike.

    Passages that another license has word for word tell nothing and are left
    out. A notice of fewer than five words can't be found and is refused.
    """
    rows = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(notices)], "notice int, license string, notice_text string")
    built = [(r["license"], list(dict.fromkeys(r["s"]))) for r in rows.select("notice", "license", shingles(F.col("notice_text")).alias("s")).orderBy("notice").collect()]
    if not all(hashes for _, hashes in built):
        raise ValueError(f"a notice needs {WORDS} words at least")
    licenses = defaultdict(set)
    for name, hashes in built:
        licenses[name].update(hashes)
    found = []
    for name, hashes in built:
        whole = len(hashes) <= PASSAGE
        for start in [0] if whole else [*range(0, len(hashes) - PASSAGE, PASSAGE), len(hashes) - PASSAGE]:
            passage = set(hashes[start : start + PASSAGE])
            alike = [passage - other for rival, other in licenses.items() if rival != name and len(passage & other) >= ALIKE * len(passage)]
            if whole or all(alike):
                found.append((len(found), name, sorted(passage), [sorted(rest) for rest in alike if rest]))
    return spark.createDataFrame(found, "notice int, license string, notice_shingles array<long>, apart array<array<long>>")


def license_matches(texts: DataFrame, key: str, notices: tuple[tuple[str, str], ...] = NOTICES, share: float = 0.8) -> DataFrame:
    """Notices found in each text: key, license, at (first shingle of the window), share.

    `share` is that of the notice or passage found best. All texts are searched
    whole, but windows are cut only where a shingle of a notice stands. The
    notices are the caller's short list, so their table may be broadcast. A
    text with several copies of a notice has a row for the first of the best
    matches.
    """
    known = templates(texts.sparkSession, notices)
    anchors = known.select(F.explode("notice_shingles").alias("_first"), F.size("notice_shingles").alias("_n")).distinct()
    hashed = texts.select(F.col(key), shingles(F.coalesce("text", F.lit(""))).alias("_all"))
    starts = hashed.select(key, "_all", F.posexplode("_all").alias("at", "_first"))
    windows = starts.join(F.broadcast(anchors), "_first").select(key, "at", F.slice("_all", F.col("at") + 1, F.col("_n")).alias("_window"))
    near = windows.withColumn("_band", F.explode(bands(F.col("_window"))))
    index = known.withColumn("_band", F.explode(bands(F.col("notice_shingles"))))
    found = near.join(F.broadcast(index), "_band")
    held = F.size(F.array_intersect("_window", "notice_shingles")) / F.size("notice_shingles")
    told = F.forall("apart", lambda rest: 2 * F.size(F.array_intersect("_window", rest)) >= F.size(rest))
    exact = found.where(told).select(key, "license", "at", held.alias("share")).where(F.col("share") >= share)
    best = exact.groupBy(key, "license").agg(F.min(F.struct((-F.col("share")).alias("less"), "at")).alias("best"))
    return best.select(key, "license", F.col("best.at").alias("at"), (-F.col("best.less")).alias("share"))


def document_licenses(documents: DataFrame) -> DataFrame:
    """Licenses stated in the documents: one row (doc_id, license, at, share) for each document and license found.

    Repeated documents with one id count as one; null and empty texts hold none.
    """
    return license_matches(documents, "doc_id")
