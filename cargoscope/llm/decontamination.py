"""Find benchmark passages in documents.

An item's windows are its runs of 13 words. A document can only contain a
window if it contains every shingle (word pair) of it, so it is enough to look
for one: the shingle that is rarest in the documents. Those rarest shingles are
the join's prefix. Where a document has one, its place in the window tells
where the window would start; if it fits into the document there, the words
are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.llm.common import stored

WINDOW = 13
#: Characters of benchmark text searched in one pass over the documents. A worker holds about 20 bytes for each, 200 MB in all.
BLOCK_CHARS = 10_000_000
#: Windows compared at once in a task, at most; words searched at once, about.
_COMPARED, _AT_ONCE = 200_000, 1_000_000

#: For each byte: lower case for A to Z, itself for letters, digits and all non-ASCII, a space for the rest.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


class Windows:
    """All windows of some benchmark items. Words are numbers, -1 what no item has and between texts."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]]):
        self.vocabulary: dict[bytes, int] = {}
        self.names, texts = [], []
        for name, text in items:
            if words := plain_words(text):
                self.names.append(name)
                texts.append([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words])
        sizes = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(sizes + 1)
        self.words = np.fromiter(chain.from_iterable([*t, -1] for t in texts), np.int32, int((sizes + 1).sum()))
        lengths, windows = np.minimum(sizes, WINDOW), np.maximum(sizes - WINDOW, 0) + 1
        self.item = np.repeat(np.arange(len(texts), dtype=np.int32), windows)
        self.length = np.repeat(lengths, windows).astype(np.int8)
        first = np.cumsum(windows) - windows
        self.start = np.arange(len(self.item)) - np.repeat(first - (ends - sizes - 1), windows)
        self.keys = np.unique(np.append(self.pairs(self.words), -1))
        self.short = np.unique(self.words[self.start[self.length == 1]])

    def pairs(self, words: np.ndarray) -> np.ndarray:
        """A number for each pair of neighbouring words, -1 if one of them is unknown."""
        pair = words[:-1].astype(np.int64) * len(self.vocabulary) + words[1:]
        pair[(words[:-1] < 0) | (words[1:] < 0)] = -1
        return pair

    def numbered(self, texts: list[list[bytes]]) -> np.ndarray:
        get = self.vocabulary.get
        return np.fromiter(chain.from_iterable(chain(map(get, t, repeat(-1)), (-1,)) for t in texts), np.int32, sum(map(len, texts)) + len(texts))

    def set_prefixes(self, often: np.ndarray) -> None:
        """Choose each window's rarest pair (the first of several), given how often each key occurs in the documents."""
        key_at = np.searchsorted(self.keys, np.append(self.pairs(self.words), -1))
        self.prefix_at, least = np.zeros(len(self.start), np.int8), often[key_at[self.start]].copy()
        for at in range(1, WINDOW - 1):
            count = often[key_at[np.minimum(self.start + at, len(self.words) - 1)]]
            rarer = (count < least) & (at < self.length - 1)
            self.prefix_at[rarer], least[rarer] = at, count[rarer]
        place = key_at[self.start + self.prefix_at]
        place[self.length == 1] = len(self.keys) + self.words[self.start[self.length == 1]]  # a single word stands for itself
        self.by_prefix = np.argsort(place, kind="stable").astype(np.int32)
        self.places = place[self.by_prefix]

    def find(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where windows occur in numbered words: arrays of places and of windows."""
        pairs = np.append(self.pairs(words), -1)
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        hits = [np.flatnonzero((self.keys[at] == pairs) & (pairs >= 0))]
        prefixes = [at[hits[0]]]
        if len(self.short):
            hits.append(np.flatnonzero(np.isin(words, self.short)))
            prefixes.append(len(self.keys) + words[hits[1]].astype(np.int64))
        place, prefix = np.concatenate(hits), np.concatenate(prefixes)
        low, high = np.searchsorted(self.places, prefix), np.searchsorted(self.places, prefix, "right")
        total = np.cumsum(high - low)
        for begin in range(0, int(total[-1]) if len(total) else 0, _COMPARED):
            number = np.arange(begin, min(begin + _COMPARED, int(total[-1])))
            hit = np.searchsorted(total, number, "right")
            window = self.by_prefix[high[hit] - (total[hit] - number)]
            start = place[hit] - self.prefix_at[window]
            same = start >= 0
            for i in range(WINDOW):
                within = i < self.length[window]
                there = np.minimum(np.maximum(start, 0) + i, len(words) - 1)
                same &= ~within | (words[there] == self.words[np.minimum(self.start[window] + i, len(self.words) - 1)])
            yield start[same], window[same]


def _portions(texts: Iterable[str | None]) -> Iterator[list[list[bytes]]]:
    """The texts' words, about as many at once as fit."""
    held: list[list[bytes]] = []
    size = 0
    for text in texts:
        held.append(plain_words(text))
        size += len(held[-1])
        if size >= _AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def _frequencies(documents: DataFrame, windows: Windows) -> np.ndarray:
    """How often each pair of the windows occurs in the documents. Other pairs aren't counted."""
    shared = documents.sparkSession.sparkContext.broadcast(windows)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        often = np.zeros(len(known.keys), np.int64)
        for batch in batches:
            for texts in _portions(batch["text"]):
                pairs = known.pairs(known.numbered(texts))
                at = np.minimum(np.searchsorted(known.keys, pairs), len(often) - 1)
                often += np.bincount(at[known.keys[at] == pairs], minlength=len(often))
        seen = np.flatnonzero(often)
        yield pd.DataFrame({"key": seen, "often": often[seen]})

    rows = documents.select("text").mapInPandas(count, "key long, often long").groupBy("key").agg(F.sum("often").alias("often")).toArrow()
    often = np.zeros(len(windows.keys), np.int64)
    often[rows["key"].to_numpy()] = rows["often"].to_numpy()
    return often


def _search(documents: DataFrame, windows: Windows) -> DataFrame:
    """The documents with n_words, hits (places of words) and items found."""
    shared = documents.sparkSession.sparkContext.broadcast(windows)

    def search(texts: pd.Series) -> pd.DataFrame:
        known, rows = shared.value, []
        for portion in _portions(texts):
            words, sizes = known.numbered(portion), np.array(list(map(len, portion)), np.int64)
            starts = np.cumsum(sizes + 1) - sizes - 1
            edges, found = np.zeros(len(words) + 1, np.int64), [np.empty(0, np.int64)]
            for start, window in known.find(words):
                np.add.at(edges, start, 1)
                np.add.at(edges, start + known.length[window], -1)
                text = np.searchsorted(starts, start, "right") - 1
                found.append(np.unique(text * len(known.names) + known.item[window]))
            hit = np.flatnonzero(np.cumsum(edges[:-1]))
            hits = np.split(hit, np.searchsorted(hit, starts[1:]))
            items: list[set] = [set() for _ in portion]
            for text, item in zip(*np.divmod(np.unique(np.concatenate(found)), max(len(known.names), 1)), strict=True):
                items[text].add(known.names[item])
            rows += [(n, places - start, sorted(names - {None})) for n, places, start, names in zip(sizes, hits, starts, items, strict=True)]
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    searched = F.pandas_udf(search, "n_words long, hits array<int>, items array<string>")
    return documents.select("row", "doc_id", searched("text").alias("found")).select("row", "doc_id", "found.*")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What every document shares with the benchmark.

    Returns doc_id, n_words, n_hit (words inside a window's occurrence), n_items
    and items_sha256 (of the items found, sorted and joined by commas), and
    contaminated: hits make up a twentieth of the words or more. Null texts
    have no words and items without words are never found. Items without an id
    are searched and hit like others, but have no name to count or list. With
    an empty benchmark nothing is hit. Ids may repeat in either table: each
    document row gets its own result.
    """
    chars = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = 1 + chars // BLOCK_CHARS
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    if passes > 1:
        rows = stored(rows, "numbered_documents")  # so that a row has the same number in every pass
    found = []
    for part in range(passes):
        block = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).select(F.col("item_id").cast("string"), "text")
        windows = Windows(block.toLocalIterator())
        windows.set_prefixes(_frequencies(rows, windows))
        found.append(_search(rows, windows))
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    if passes > 1:
        together = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
        hits = hits.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), together("hits"), together("items"))
    names = F.array_join(F.array_sort("items"), ",")
    n_hit = F.size("hits").cast("long")
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, whole and with all columns.

    Each is judged by its text, whatever its id, so copies share their fate.
    Null and empty texts have no words and stay.
    """
    by_text = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    bad = contamination(by_text, benchmark).where("contaminated").select(F.col("doc_id").alias("_text_hash"))
    bad = stored(bad, "contaminated")  # few rows, by measured size
    return documents.join(bad, F.xxhash64(documents["text"]) == bad["_text_hash"], "left_anti")
