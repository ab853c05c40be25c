"""Score documents for quality with a regularised quadratic discriminant.

Each class of labelled documents is a normal distribution over transformed text
statistics. Its covariance is shrunk towards the common one and its own diagonal,
which keeps it invertible with few labels. A document's score compares the two
log densities, by Mahalanobis distance through Cholesky factors made once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("words", "word_length", "symbols", "marks", "stops", "capitals", "digits", "long_words", "new_words", "new_lines")
SYMBOLS, MARKS, STOPS = (np.isin(np.arange(256), list(s)) for s in (b"#*$%&|<>", b"!?", b".,;:"))
CAPITALS, SMALL, DIGITS = (np.isin(np.arange(256), list(s)) for s in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789"))
KINDS = np.stack([SYMBOLS, MARKS, STOPS, CAPITALS, SMALL, DIGITS], 1).astype(np.int64)


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of a whole text, as in ``FEATURES``; a null text is an empty one.

    Shares are smoothed by one half and taken as logarithms, which makes them nearer to normal.
    """
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    symbols, marks, stops, capitals, small, digits = (np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ KINDS).tolist()
    share = lambda part, whole: np.log((part + 0.5) / (whole + 1))
    return [np.log1p(n), np.log((len(data) + 1) / (n + 1)), share(symbols, n), share(marks, n), share(stops, n),
            share(capitals, capitals + small), share(digits, n), share(sum(len(w) > 12 for w in words), n),
            np.log((len(set(words)) + 1) / (n + 1)), np.log((len(set(lines)) + 1) / (len(lines) + 1))]


def statistics_of(text):
    """A column of the statistics of a text column."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    return of(text)


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, then 1): mean, inverse Cholesky factor, and the log density's constant part."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        density = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, c in zip(self.means, self.factors, self.constants, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(labelled: DataFrame, shrink_common: float = 0.1, shrink_diagonal: float = 0.05) -> Discriminant:
    """Fit to ``label`` (0 or 1) and ``x`` (array of statistics) over all rows.

    Spark adds up counts, sums and products; only these totals, two rows, come to the
    driver. A class without rows takes the common distribution, so that the score is
    then the share of class 1 wherever it is.
    """
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = [F.col("x")[i] for i in range(d)]
    totals = labelled.where("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), F.array(*(F.sum(v) for v in x)).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("products")).collect()
    n, sums, products = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for r in totals:
        n[r.label], sums[r.label] = r.n, r.sums
        for (i, j), v in zip(pairs, r.products, strict=True):
            products[r.label, i, j] = products[r.label, j, i] = v

    def moments(n, sums, products):
        mean = sums / max(n, 1)
        return mean, products / max(n, 1) - np.outer(mean, mean)

    common_mean, _ = moments(n.sum(), sums.sum(0), products.sum(0))
    own = [moments(*c) if c[0] else (common_mean, np.zeros((d, d))) for c in zip(n, sums, products, strict=True)]
    common = sum(k * cov for k, (_, cov) in zip(n, own, strict=True)) / max(n.sum(), 1)
    means, factors, constants = [], [], []
    for k, (mean, cov) in zip(n, own, strict=True):
        a = shrink_common + (1 - shrink_common) * d / (d + k)  # from 1 without rows, falling smoothly
        cov = (1 - a) * cov + a * common
        cov = (1 - shrink_diagonal) * cov + shrink_diagonal * np.diag(np.diag(cov)) + 1e-3 * np.eye(d)
        lower = np.linalg.cholesky(cov)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        constants.append(np.log((k + 1) / (n.sum() + 2)) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(constants))


def train(docs: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit to the documents that ``labels`` (``doc_id, quality``) marks. Null ids and labels are left out."""
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    return fit(docs.select("doc_id", statistics_of("text").alias("x")).join(known, "doc_id"))


def scored(text, model: Discriminant):
    """A column of scores from 0 to 1; higher: better. Empty and null texts get one too."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(-1, len(FEATURES))))

    return of(text)


def held_out(folds: int = 5):
    """Whether a document is kept from training: its id's CRC-32 is a multiple of ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))


def classify(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, folds: int = 5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row, learned from documents that are not held out."""
    model = train(docs.where(~held_out(folds)), labels)
    return docs.select("doc_id", held_out(folds).alias("held_out"), scored("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``."""
    return docs.where(scored("text", train(docs, labels)) >= threshold)
