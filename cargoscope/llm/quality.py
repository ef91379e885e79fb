"""Score the quality of texts with a regularised quadratic discriminant.

Each text becomes a few statistics, transformed so that they spread about
evenly. For each class the mean and covariance of these statistics are learnt;
covariances are shrunk towards a common diagonal, so that a statistic that is
constant in one class doesn't decide alone. A text's score comes from the
difference of the two log-densities (Mahalanobis distances and determinants).
Each covariance is factored once, and the factors are kept in the model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cargoscope.llm.common import stored

FEATURES = ("length", "upper", "digits", "symbols", "exclaim", "word_length", "distinct", "repeats", "line_repeats", "marked_words")
#: Share of the common diagonal in each class's covariance, and a floor for its variances.
SHRINKAGE, FLOOR = 0.1, 0.05
#: From this score on a text counts as good.
THRESHOLD = 0.7

_MARKS = bytes(set(range(33, 127)) - set(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz.,;:'\"!?()-"))


def statistics(text: str | None) -> list[float]:
    """The values of FEATURES for a text. Shares are of characters, words or lines; an empty text has zeros."""
    data = (text or "").encode()
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    if not words:
        return [0.0] * len(FEATURES)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = int(count[33:].sum())
    letters = int(count[65:91].sum() + count[97:123].sum())
    marks = int(count[list(_MARKS)].sum())
    share = lambda part, whole: np.sqrt(part / whole) if whole else 0.0  # spreads small shares
    return [
        np.log1p(len(words)),
        share(int(count[65:91].sum()), letters),
        share(int(count[48:58].sum()), chars),
        share(marks, chars),
        share(int(count[33]), chars),
        np.log(chars / len(words)),
        np.log(len(set(words)) / len(words)) / np.log1p(len(words)),
        share(sum(a == b for a, b in zip(words, words[1:], strict=False)), len(words)),
        share(len(lines) - len(set(lines)), len(lines)),
        share(sum(w[-1] in _MARKS for w in words), len(words)),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Means, inverted Cholesky factors of the covariances, and log-determinants of the two classes; `prior` is the log-odds of class 1."""

    means: np.ndarray
    factors: np.ndarray
    log_determinants: np.ndarray
    prior: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of values."""
        density = [
            -0.5 * (((values - mean) @ factor.T) ** 2).sum(axis=1) - 0.5 * log_determinant
            for mean, factor, log_determinant in zip(self.means, self.factors, self.log_determinants, strict=True)
        ]
        # statistics aren't independent: their whole sum would push every score to 0 or 1, so it is damped by the root of their number
        difference = (density[1] - density[0]) / len(FEATURES) ** 0.5 + self.prior
        return 1 / (1 + np.exp(-np.clip(difference, -30, 30)))


def fit(examples: DataFrame) -> Discriminant:
    """Learn from all rows of `examples`: columns label (0 or 1) and values.

    Spark computes each class's means and covariances; two rows reach the
    driver. A class with fewer than two examples gets the common moments, so
    that without examples every score equals the prior.
    """
    n = len(FEATURES)
    value = [F.col("values")[i] for i in range(n)]
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    moments = [*[F.avg(v) for v in value], *[F.covar_pop(value[i], value[j]) for i, j in pairs]]
    rows = {r["label"]: r for r in examples.where("label in (0, 1)").groupBy("label").agg(F.count("*").alias("n"), F.array(*moments).alias("moments")).collect()}
    counts = np.array([rows[k]["n"] if k in rows else 0 for k in (0, 1)], float)
    means, covariances = np.zeros((2, n)), np.zeros((2, n, n))
    for k, row in rows.items():
        means[k] = row["moments"][:n]
        for (i, j), c in zip(pairs, row["moments"][n:], strict=True):
            covariances[k, i, j] = covariances[k, j, i] = c
    weight = counts / max(counts.sum(), 1)
    common_mean = weight @ means
    common = np.einsum("k,kij->ij", weight, covariances) + np.einsum("k,ki,kj->ij", weight, means - common_mean, means - common_mean)
    for k in (0, 1):
        if counts[k] < 2:
            means[k], covariances[k] = common_mean, common
    diagonal = np.diag(np.diag(common) + FLOOR**2)
    factor = np.linalg.cholesky((1 - SHRINKAGE) * covariances + SHRINKAGE * diagonal)
    return Discriminant(means, np.linalg.inv(factor), 2 * np.log(np.diagonal(factor, axis1=1, axis2=2)).sum(axis=1), float(np.log((counts[1] + 1) / (counts[0] + 1))))


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics(t) for t in texts], dtype=object)


def learnt_score(measured: DataFrame, labels: DataFrame, learn_from: Column) -> Column:
    """Learn from the measured rows (doc_id, values) that have a label and for which `learn_from` holds: the score as a column over `values`."""
    known = labels.where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    model = fit(measured.where(learn_from).join(known, "doc_id"))
    score = F.pandas_udf(lambda values: pd.Series(model.score(np.stack(values)) if len(values) else [], dtype=float), "double")
    return score("values")


def in_fold(folds: int, fold: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_quality(documents: DataFrame, labels: DataFrame, folds: int = 4, held_fold: int = 2) -> DataFrame:
    """Quality of every document, with one fold of the ids held out from learning: doc_id, held_out, score, predicted.

    Null labels are passed over. Scores depend on the text alone. Each document
    row gets a score, repeated ids and null texts included; without labels all
    scores are 0.5.
    """
    held_out = in_fold(folds, held_fold)
    measured = stored(documents.select("doc_id", text_statistics("text").alias("values")), "quality_statistics")
    scores = measured.select("doc_id", held_out.alias("held_out"), learnt_score(measured, labels, ~held_out).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def good_documents(documents: DataFrame, labels: DataFrame, folds: int = 4, held_fold: int = 2) -> DataFrame:
    """The documents that the classifier doesn't reject, whole and with all columns.

    It learns as in `document_quality`. Each row is judged by its own text, and
    null texts as empty ones; without labels all rows are rejected. The
    statistics are stored beside the rows, so no text is shuffled or measured
    twice.
    """
    rows = stored(documents.select(F.struct("*").alias("document"), text_statistics("text").alias("values")), "measured_documents")
    score = learnt_score(rows.select("document.doc_id", "values"), labels, ~in_fold(folds, held_fold))
    return rows.where(score >= THRESHOLD).select("document.*")
