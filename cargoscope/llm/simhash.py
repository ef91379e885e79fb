"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in two bits at most agree on six of their eight bytes
at least. So each distinct fingerprint goes to 28 shards, one for each way to
leave two bytes out, named by the other six. Any two fingerprints that link
meet in a shard, and a shard can't hold more than 2^16 fingerprints, however
many documents there are.

Each shard's fingerprints form a BK-tree: a child hangs on its parent by their
Hamming distance. A search follows only the edges whose distance is within the
radius of the query's own. All trees that a task holds are built and searched
together, level by level, with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.llm.common import has_repeats, one_row_per_key, smallest_rows, stored
from cargoscope.llm.components import connected_components

SHINGLE_WORDS, RADIUS, SEED = 3, 2, 42
#: Fingerprints compared at once in a task, at most.
_AT_ONCE = 4_000_000


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: a bit is 1 if set in over half of its shingles' hashes.

    A text with fewer words than a shingle has one shingle, a text without
    words has the fingerprint 0. Only A to Z are lower-cased.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(words)), strict=False) if len(found) >= words else [found]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i : i + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def bk_forest(prints: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BK-trees of all shards: the root of each fingerprint's tree, and the edges as sorted keys with their children.

    An edge's key is parent * 65 + distance. The first fingerprint of a group
    is its node; the others are grouped by their distance to it, and so on.
    """
    left, group = np.arange(len(prints)), shard
    roots, keys, children = None, [], []
    while len(left):
        _, first, of = np.unique(group, return_index=True, return_inverse=True)
        node = left[first][of]
        if roots is None:
            roots = node
        else:
            keys.append(group[first])
            children.append(left[first])
        rest = left != node
        left, node = left[rest], node[rest]
        group = node * 65 + np.bitwise_count(prints[left] ^ prints[node])
    key = np.concatenate([np.empty(0, np.int64), *keys])
    order = np.argsort(key)
    return roots if roots is not None else left, key[order], np.concatenate([np.empty(0, np.int64), *children])[order]


def bk_search(prints: np.ndarray, queries: np.ndarray, forest: tuple[np.ndarray, np.ndarray, np.ndarray], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, match) of fingerprints of one shard that differ in `radius` bits at most."""
    roots, keys, children = forest
    query, node = queries, roots[queries]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    while len(query):
        distance = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
        near = distance <= radius
        found.append((query[near], node[near]))
        wanted = (node * 65 + distance)[:, None] + np.arange(-radius, radius + 1)
        wanted = np.where(wanted // 65 == node[:, None], wanted, -1)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1) if len(keys) else np.zeros_like(wanted)
        row, column = np.nonzero(keys[at] == wanted) if len(keys) else (query[:0], query[:0])
        query, node = query[row], children[at[row, column]]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _least_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n items the smallest one it is linked to, over any number of links."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        least = least[least]
        if (least == before).all():
            return least


def _shard_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links inside shards: each fingerprint's node with the smallest node its tree search reaches."""
    for batch in batches:
        sizes = batch["members"].map(len).to_numpy()
        members = [m for row in batch["members"] for m in row]
        node = np.array([m["node"] for m in members], np.int64)
        prints = np.array([m["print"] for m in members], np.int64).view(np.uint64)
        order = np.lexsort((node, shard := np.repeat(np.arange(len(sizes)), sizes)))
        node, prints, shard = node[order], prints[order], shard[order]
        forest, least = bk_forest(prints, shard), np.arange(len(node))
        compared = np.cumsum(sizes[shard]) // _AT_ONCE
        for part in range(int(compared[-1]) + 1 if len(compared) else 0):
            a, b = bk_search(prints, np.flatnonzero(compared == part), forest, RADIUS)
            least = _least_reached(len(node), np.concatenate([a, np.arange(len(node))]), np.concatenate([b, least]))
        linked = least != np.arange(len(node))
        yield pd.DataFrame({"a": node[linked], "b": node[least[linked]]}).drop_duplicates()


def _grouped(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash, fingerprint, component_id and linked (the group's smallest fingerprint) of every document."""
    fingerprint = F.pandas_udf(lambda texts: pd.Series([simhash(t) for t in texts], dtype="uint64").astype("int64"), "long")
    printed = stored(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint("text").alias("print")), "simhash")
    nodes = stored(printed.groupBy("print").agg(F.min("doc_id").alias("least_id")), "simhash_nodes")

    masks = np.array([2**64 - 1 - (0xFF << 8 * i | 0xFF << 8 * j) for i, j in combinations(range(8), 2)], np.uint64).view(np.int64).tolist()
    shards = F.explode(F.array(*[F.struct(F.lit(k).alias("bytes"), F.col("print").bitwiseAND(F.lit(m)).alias("rest")) for k, m in enumerate(masks)]))
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # each fingerprint becomes 28 rows
    sent = nodes.repartition(partitions, "print").select("print", F.col("print").alias("node"), shards.alias("shard"))
    members = sent.groupBy("shard").agg(F.collect_list(F.struct("print", "node")).alias("members")).where(F.size("members") > 1)
    links = members.select("members").mapInPandas(_shard_links, "a long, b long")
    components = connected_components(links)

    linked = components.select(F.col("node").alias("print"), "component")
    of_print = stored(nodes.join(linked, "print", "left").select("print", "least_id", F.coalesce("component", "print").alias("linked")), "simhash_groups")
    ids = of_print.groupBy("linked").agg(F.min("least_id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    groups = of_print.join(ids, "linked").select("print", "linked", "component_id")
    return printed.join(groups, "print").select("doc_id", "text_hash", digits.alias("fingerprint"), "component_id", "linked")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id it is linked to: doc_id, fingerprint, component_id.

    Documents link if their fingerprints differ in two bits at most; links
    chain. Equal fingerprints are one node, so copies cost nothing further.
    Null texts have no words. Repeated rows are returned as often as they come;
    columns other than doc_id and text are ignored. Documents without a doc_id
    that link to none with one have no component_id.
    """
    return _grouped(documents).drop("text_hash", "linked")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, whole and with all columns.

    Of rows that repeat this doc_id the smallest stays. Rows without a doc_id
    stand only for groups in which no row has one.
    """
    grouped = _grouped(documents)
    standing = grouped.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id"), "text_hash")
    standing = stored(standing, "standing_documents")  # its measured size tells Spark whether texts must be shuffled
    same = (documents["doc_id"] == standing["kept_id"]) & (F.xxhash64(documents["text"]) == standing["text_hash"])
    kept = documents.join(standing, same, "left_semi")
    if has_repeats(standing, "kept_id"):
        kept = smallest_rows(kept, "doc_id")
    without_id = stored(grouped.where("component_id is null").groupBy("linked").agg(F.min("text_hash").alias("_text_hash")), "standing_without_id")
    if without_id.isEmpty():
        return kept
    others = documents.where("doc_id is null").withColumn("_text_hash", F.xxhash64("text")).join(without_id, "_text_hash", "left_semi")
    return kept.unionByName(one_row_per_key(others, "_text_hash").drop("_text_hash"))
