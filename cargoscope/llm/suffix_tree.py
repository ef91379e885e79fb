"""Score texts with a probabilistic suffix tree.

The tree predicts a text letter by letter (byte by byte) from up to five
letters before it. A context gets a distribution of its own if it was seen a
few times and its letters diverge from the distribution of its suffix, which
is one letter shorter; otherwise it shares the suffix's. Distributions are
smoothed with those of the suffix, the more the more different letters follow
the context.

The tree is a table that grows with the corpus. It is built level by level,
each context beside its suffix, for all runs (letters with their contexts)
that occur in the texts to score. Every task holds the scores of the most
frequent runs; the other runs of a text are joined to theirs.

A text is its tokens with a space between them, and a line feed at its end. No
context reaches back beyond the start of its text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.llm.common import stored

DEPTH = 5
#: A context seen less often shares its suffix's distribution. This doesn't depend on the size of the corpus.
LEAST_SEEN = 10
#: What a distribution of its own must add to the log-likelihood of the corpus, in nats for each letter seen after the context.
DIVERGENCE = 1.0
#: Tokens whose counts every task holds, at most; the others are joined.
COMMON_TOKENS = 100_000
#: The same for runs of letters.
COMMON_RUNS = 1_000_000
#: Distinct tokens that a task counts before it passes them on, and letters that it handles at once.
_HELD, _LETTERS = 500_000, 8_000_000


def tokens(text: str | None) -> list[bytes]:
    """Words of the text with A to Z in lower case, then the end (an empty token)."""
    return [*(text or "").encode().lower().split(), b""]


def _letters(text: str | None) -> bytes:
    """The text as the tree reads it. The letter 0 isn't told from the letter 1."""
    return b" ".join(tokens(text)[:-1]).replace(b"\0", b"\1") + b"\n"


def _portions(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append(_letters(text))
        size += len(held[-1])
        if size >= _LETTERS:
            yield held
            held, size = [], 0
    if held:
        yield held


def letter_runs(data: bytes) -> np.ndarray:
    """Each letter with the five before it as a number, the letter lowest. Letters of earlier texts are zeros."""
    letters = np.frombuffer(b"\n" + data, np.uint8).astype(np.int64)
    runs = letters[1:].copy()
    for k in range(1, DEPTH + 1):
        runs[k - 1 :] |= letters[:-k] << 8 * k
    starts = np.flatnonzero(letters == 10)
    for k in range(DEPTH - 1):
        at = starts[starts + k < len(runs)] + k
        runs[at] &= 256 ** (k + 2) - 1
    return runs


def count_tokens(texts: DataFrame) -> DataFrame:
    """How often each token occurs: token, count."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        out = lambda: pd.DataFrame({"token": list(seen), "count": list(seen.values())})
        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens(text))
                if len(seen) > _HELD:
                    yield out()
                    seen.clear()
        yield out()

    return texts.select("text").mapInPandas(count, "token binary, count long").groupBy("token").agg(F.sum("count").alias("count"))


def count_letters(texts: DataFrame) -> DataFrame:
    """How often each letter follows each context of up to five letters: length, letters (context and letter), count, times.

    `count` is over the texts with `learn`. `times` is over all texts, and only
    where no longer context was possible, so these are the runs to score. Only
    the longest runs are counted in the texts; the others are sums over them.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for learn in (True, False):
                for portion in _portions(batch["text"][batch["learn"] == learn]):
                    runs, times = np.unique(letter_runs(b"".join(portion)), return_counts=True)
                    yield pd.DataFrame({"run": runs, "count": times * learn, "times": times})

    counted = texts.select("text", "learn").mapInPandas(count, "run long, count long, times long")
    runs = counted.groupBy("run").agg(F.sum("count").alias("count"), F.sum("times").alias("times"))
    suffixes = F.array(*[F.struct(F.lit(n).alias("length"), F.col("run").bitwiseAND(F.lit(256 ** (n + 1) - 1)).alias("letters")) for n in range(DEPTH + 1)])
    long_enough = F.filter(suffixes, lambda s: (s["length"] == 0) | (F.col("run") >= F.pow(F.lit(256.0), s["length"])))
    cut = runs.select("run", "count", "times", F.explode(long_enough).alias("cut")).select("run", "count", "times", "cut.*")
    times = F.when(F.col("letters") == F.col("run"), F.col("times")).otherwise(0)
    return cut.groupBy("length", "letters").agg(F.sum("count").alias("count"), F.sum(times).alias("times"))


def run_scores(letter_counts: DataFrame) -> DataFrame:
    """The tree's log10 probability of each run's last letter: run, times, run_score. Letters never seen share a rest."""
    counts, levels = stored(letter_counts, "letter_counts"), []
    for n in range(DEPTH + 1):
        level = counts.where(F.col("length") == n).select("letters", "count", "times")
        if n:
            shorter = levels[-1].select(F.col("letters").alias("suffix"), F.col("likely").alias("below"))
            level = level.withColumn("suffix", F.col("letters").bitwiseAND(F.lit(256**n - 1))).join(shorter, "suffix")
        else:
            level = level.withColumn("below", F.lit(1 / 256))
        context = Window.partitionBy("context")  # 256 letters at most
        follows = F.col("count") > 0
        level = level.withColumn("context", F.shiftright("letters", 8)).withColumns({
            "seen": F.sum("count").over(context),
            "kinds": F.sum(follows.cast("long")).over(context),
            "fit": F.sum(F.when(follows, F.col("count") * F.log(F.col("count") / F.col("below"))).otherwise(0.0)).over(context),
        })
        gain = F.col("fit") - F.col("seen") * F.log("seen")
        own = (F.col("seen") >= LEAST_SEEN) & (gain >= DIVERGENCE * F.col("kinds"))
        smooth = (F.col("count") + F.col("kinds") * F.col("below")) / (F.col("seen") + F.col("kinds"))
        levels.append(stored(level.select("letters", "times", F.when(own, smooth).otherwise(F.col("below")).alias("likely")), "tree_level"))
    tree = levels[0]
    for level in levels[1:]:
        tree = tree.unionByName(level)
    return tree.where("times > 0").select(F.col("letters").alias("run"), "times", F.log10("likely").alias("run_score"))


def sum_scores(texts: list[bytes], runs: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
    """Each text's sum over the runs given (sorted, one at least), and its other runs: text (its number), run, times."""
    found = letter_runs(b"".join(texts))
    at = np.minimum(np.searchsorted(runs, found), len(runs) - 1)
    given = runs[at] == found
    starts = np.cumsum([0, *map(len, texts[:-1])])
    sums = np.add.reduceat(np.where(given, scores[at], 0.0), starts)
    others = np.flatnonzero(~given)
    rest = pd.DataFrame({"text": np.searchsorted(starts, others, "right") - 1, "run": found[others]})
    return sums, rest.groupby(["text", "run"]).size().reset_index(name="times")


def _common(counted: DataFrame, count: str, most: int) -> Column:
    """Whether a row is among the most frequent ones, `most` at most."""
    step = F.floor(F.log2(count) * 8)  # an eighth of a power of two: a few hundred steps
    steps = counted.groupBy(step.alias("step")).agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect()
    fits = [r["step"] for r, n in zip(steps, np.cumsum([r["n"] for r in steps]), strict=True) if n <= most]
    return step >= fits[-1] if fits else F.lit(False)


def text_scores(documents: DataFrame, learn_from: Column) -> DataFrame:
    """log10 probabilities of every text: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Learns from the rows for which `learn_from` holds. `score` is the tree's.
    The base score takes each token by itself, by its smoothed frequency. The
    counts of common tokens and the scores of common runs of letters are at
    hand in every task; each other token or run of a document is joined to its
    own. Null texts are empty: their only token is the end. Rows that repeat a
    doc_id are scored each for itself. Without rows to learn from, all letters
    are equally likely.
    """
    counted = stored(count_tokens(documents.where(learn_from)), "token_counts")
    n, v = counted.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    tree = stored(run_scores(count_letters(documents.select("text", F.coalesce(learn_from, F.lit(False)).alias("learn")))), "run_scores")
    common_run = _common(tree, "times", COMMON_RUNS)
    held = tree.where(common_run).select("run", "run_score").toArrow().to_pandas().sort_values("run")
    held_runs, held_scores = np.array([-1, *held["run"]], np.int64), np.array([0, *held["run_score"]], np.float64)
    common_tokens = {bytes(r["token"]): r["count"] for r in counted.where(_common(counted, "count", COMMON_TOKENS)).collect()}
    shared = documents.sparkSession.sparkContext.broadcast((common_tokens, held_runs, held_scores))
    least = float(n + 0.1 * (v + 1))

    def widened(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.reindex(columns=columns).astype({"doc_id": object})  # Arrow can't make one array of text from missing numbers

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each document, under a token that no text has, and one for each of its tokens and runs that isn't common."""
        common, runs, scores = shared.value
        base = {token: float(np.log10((count + 0.1) / least)) for token, count in common.items()}
        for batch in batches:
            by_tree, done = [], 0
            for portion in _portions(batch["text"]):
                sums, rest = sum_scores(portion, runs, scores)
                by_tree.extend(sums)
                if len(rest):
                    of = batch["row"].to_numpy()[done + rest["text"].to_numpy()]
                    keys = [b" run %d" % run for run in rest["run"]]
                    yield widened(pd.DataFrame({"row": of, "token": keys, "times": rest["times"], "n_known": 0, "base_score": 0.0}))
                done += len(portion)
            rows, rare = [], []
            for row, doc_id, text, score in zip(batch["row"], batch["doc_id"], batch["text"], by_tree, strict=True):
                found, n_known, by_token = Counter(tokens(text)), 0, 0.0
                for token, count in found.items():
                    if token in base:
                        n_known += count
                        by_token += count * base[token]
                    else:
                        rare.append((row, token, count, 0.0))
                rows.append((row, b" %d" % row, 0, score, doc_id, found.total(), n_known, by_token))
            yield pd.DataFrame(rows, columns=columns)
            for i in range(0, len(rare), 200_000):
                yield widened(pd.DataFrame(rare[i : i + 200_000], columns=columns[:4]))

    doc_id = F.col("doc_id").cast("string")  # pandas would turn ids beside a null into floating-point numbers
    columns = ["row", "token", "times", "score", "doc_id", "n_tokens", "n_known", "base_score"]
    schema = "row long, token binary, times long, score double, doc_id string, n_tokens long, n_known long, base_score double"
    read = documents.select(F.monotonically_increasing_id().alias("row"), doc_id, "text").mapInPandas(score, schema)
    run_key = F.concat(F.lit(" run "), F.col("run").cast("string")).cast("binary")
    other_runs = tree.where(~common_run).select(run_key.alias("token"), F.lit(None).cast("long").alias("count"), "run_score")
    known = counted.withColumn("run_score", F.lit(None).cast("double")).unionByName(other_runs)
    count = F.coalesce("count", F.lit(0))
    return (
        read.join(known, "token", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id"),
            F.max("n_tokens").alias("n_tokens"),
            F.sum(F.coalesce("n_known", F.when(count > 0, F.col("times")).otherwise(0))).alias("n_known"),
            F.sum(F.coalesce("base_score", F.col("times") * F.log10((count + 0.1) / F.lit(least)))).alias("base_score"),
            F.sum(F.coalesce("score", F.col("times") * F.col("run_score"))).alias("score"),
        )
        .select("doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
    )


def document_scores(documents: DataFrame, folds: int = 10, held_fold: int = 0) -> DataFrame:
    """Scores of all documents by a model that hasn't seen one fold of the ids (held_out)."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_fold, F.lit(False))
    return text_scores(documents, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
