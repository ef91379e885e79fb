"""Periodic runs in texts: stretches of words that repeat with a fixed period.

Words become 64-bit numbers, and all texts of a batch are searched together
with numpy. Short periods are found by comparing the words at each such
distance. For longer ones, each scale t (8, 16, 32, ... words) has a string
synchronising set: positions chosen by the hashes of t words nearby, so that
equal contexts of 2t words are chosen alike. A run of period 3t to 6t then has
two chosen positions with equal contexts, one period apart. Such pairs propose
periods, which are extended to both sides and compared word by word. Regions
that repeat with less than a third of t have no chosen positions; their periods
were found before, at smaller scales.
"""

from __future__ import annotations

from itertools import count, takewhile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has this many words and periods at least.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: The first scale; periods under three times as many words are compared directly.
_SCALE = 8
#: Words searched at once, about.
_AT_ONCE = 500_000
_BASE = 0x9E3779B97F4A7C15
_NO_HASH = np.uint64(2**64 - 1)


def _mixed(h: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64."""
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


class _Hashes:
    """Hashes of any stretch of words, from sums of the words times powers of a base modulo 2^64."""

    def __init__(self, words: np.ndarray):
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), base, np.uint64)]))

        self.inverse = powers(pow(_BASE, -1, 2**64))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers(_BASE)[:-1])])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


def _stretches(words: np.ndarray, period: int, least: int) -> np.ndarray:
    """Maximal stretches of `least` words or more that repeat with a period: rows (start, length, period)."""
    same = np.flatnonzero(words[period:] == words[:-period])
    first = np.flatnonzero(np.diff(same, prepend=-2) > 1)
    length = np.diff(first, append=len(same)) + period
    long = length >= least
    return np.stack([same[first[long]], length[long], np.full(long.sum(), period)], axis=1)


def _chosen(hashes: _Hashes, known: np.ndarray, scale: int, n: int) -> np.ndarray:
    """The synchronising set of a scale: where the smallest hash within `scale` positions comes first or last."""
    ids = _mixed(hashes.of(slice(0, n - scale + 1), slice(scale, n + 1)))
    regions = known[(known[:, 2] <= scale // 3) & (known[:, 1] >= scale) & (known[:, 0] + scale <= n)]
    edges = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edges, regions[:, 0], 1)
    np.add.at(edges, np.minimum(regions[:, 0] + regions[:, 1] - scale + 1, len(ids)), -1)
    ids[np.cumsum(edges[:-1]) > 0] = _NO_HASH
    least, width = ids, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least != _NO_HASH) & ((ids[:-scale] == least) | (ids[scale:] == least)))


def _extension(hashes: _Hashes, at: np.ndarray, period: np.ndarray, n: int, side: int) -> np.ndarray:
    """For how many words after (side 1) or before (side -1) each position the words repeat one period later."""
    length = np.zeros(len(at), np.int64)
    for bit in reversed(range(n.bit_length())):
        more = length + (1 << bit)
        fits = (at + period + more <= n) if side > 0 else (at >= more)
        i, p, m = at[fits], period[fits], more[fits]
        start, end = (i, i + m) if side > 0 else (i - m, i)
        length[np.flatnonzero(fits)[hashes.of(start, end) == hashes.of(start + p, end + p)]] += 1 << bit
    return length


def _proposed(words: np.ndarray, hashes: _Hashes, known: np.ndarray, scale: int) -> np.ndarray:
    """Stretches of period 3 to 6 times the scale, from pairs of chosen positions with equal contexts."""
    n = len(words)
    chosen = _chosen(hashes, known, scale, n)
    context = hashes.of(chosen, chosen + 2 * scale)
    pairs = []
    for k in count(1):
        apart = chosen[k:] - chosen[:-k]
        if not (apart < 6 * scale).any():
            break
        pair = (apart >= 3 * scale) & (apart < 6 * scale) & (context[k:] == context[:-k])
        pairs.append(np.stack([chosen[:-k][pair], apart[pair]], axis=1))
    at, period = np.concatenate([np.empty((0, 2), np.int64), *pairs]).T
    before = _extension(hashes, at, period, n, -1)
    length = before + period + _extension(hashes, at, period, n, 1)
    long = length >= LEAST_PERIODS * period
    found = np.unique(np.stack([at - before, length, period], axis=1)[long], axis=0)
    right = [np.array_equal(words[s : s + m - p], words[s + p : s + m]) for s, m, p in found]
    wrong = np.unique(found[~np.array(right, bool), 2])  # by equal hashes of unequal words
    return np.concatenate([found[np.array(right, bool)], *[_stretches(words, p, LEAST_PERIODS * p) for p in wrong]])


def periodic_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """All runs of each text's words: rows (start, length, smallest period), by start, then period.

    A run has `LEAST_WORDS` words and `LEAST_PERIODS` periods at least, and
    can't be extended to either side.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    total = int(sizes.sum()) + len(sizes)
    words = _mixed(np.arange(total, dtype=np.uint64) + np.uint64(_BASE))  # what stays of these separates the texts
    for i, start in zip(order, starts, strict=True):
        words[start : start + len(texts[i])] = np.fromiter(map(hash, texts[i]), np.int64, len(texts[i])).view(np.uint64)
    short = [_stretches(words, p, max(_SCALE, LEAST_PERIODS * p)) for p in range(1, min(3 * _SCALE, total))]
    known = np.concatenate([np.empty((0, 3), np.int64), *short])
    longest = int(sizes[0]) if len(sizes) else 0
    scales = takewhile(lambda t: 3 * LEAST_PERIODS * t <= longest, (_SCALE << k for k in count()))
    for scale in scales:  # the longest texts come first
        part = words[: starts[np.flatnonzero(sizes >= 3 * LEAST_PERIODS * scale)[-1]] + sizes[sizes >= 3 * LEAST_PERIODS * scale][-1]]
        hashes = _Hashes(part) if scale == _SCALE else hashes
        known = np.concatenate([known, _proposed(part, hashes, known, scale)])
    runs = known[known[:, 1] >= LEAST_WORDS]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # a stretch that also repeats with a multiple of its period was found for both
    runs = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=[[-1, -1]]) != 0, axis=1)] if len(runs) else runs
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(starts, runs[:, 0], "right") - 1
    runs[:, 0] -= starts[text]
    found: list[np.ndarray] = [runs[:0]] * len(texts)
    for i in np.unique(text):
        found[order[i]] = runs[text == i]
    return found


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, of each run only its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([w for w, covered in zip(words, np.cumsum(edges[:-1]).tolist(), strict=True) if not covered])


def _searched(texts: pd.Series) -> pd.DataFrame:
    rows: list[tuple] = []
    held: list[list[bytes]] = []

    def search() -> None:
        for words, runs in zip(held, periodic_runs(held), strict=True):
            rows.append(((collapsed(words, runs) if len(runs) else b" ".join(words)).decode(), *runs.T))
        held.clear()

    waiting = 0
    for text in texts:
        held.append((text or "").encode().split())
        waiting += len(held[-1])
        if waiting >= _AT_ONCE:
            search()
            waiting = 0
    search()
    return pd.DataFrame(rows, columns=["collapsed", "starts", "lengths", "periods"])


def with_runs(documents: DataFrame) -> DataFrame:
    """Each document's doc_id with `runs` (start, length, period, by start, then period) and `collapsed`.

    Words are what ASCII white space separates, numbered from 0. `collapsed` is
    the text without the repetitions, its words joined by single spaces. Null
    and empty texts have no runs and an empty `collapsed`. Each row is searched
    by itself, also if it repeats another or has no id. Other columns of the
    input are ignored.
    """
    searched = F.pandas_udf(_searched, "collapsed string, starts array<long>, lengths array<long>, periods array<long>")
    found = documents.select("doc_id", searched("text").alias("found"))
    zipped = F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"), F.col("found.periods").alias("period"))
    return found.select("doc_id", zipped.alias("runs"), "found.collapsed")


def document_runs(documents: DataFrame) -> DataFrame:
    """Runs of each document in brief: their number, the one with most periods, and digests of all and of the text without them.

    Of runs with equally many periods (by the exact quotient) the first counts,
    then the one with the smaller period. Without runs, the four columns about
    that run are null.
    """

    def more_periods(a, b):
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return F.when(left > right, -1).when(left < right, 1).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int")).otherwise(
            F.signum(a["period"] - b["period"]).cast("int")
        )

    top = F.try_element_at(F.array_sort("runs", more_periods), F.lit(1))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return with_runs(documents).select("doc_id", "runs", "collapsed", top.alias("top")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
