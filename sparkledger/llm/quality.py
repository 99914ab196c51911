"""A quality classifier: regularized quadratic discriminant over document statistics.

Each class is a normal distribution over a few transformed statistics of the
text. Its covariance is shrunk towards its diagonal and kept as a Cholesky
factor; a document's score compares its log-density under the two classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.words import chunks, span_hashes, word_bounds

STATISTICS = ("length", "upper_case", "digits", "symbols", "punctuation", "distinct_words", "word_length", "repeated_words")
#: How far a class's covariance moves towards its diagonal.
SHRINKAGE = 0.1
#: Least variance of a statistic within a class, so that a constant one cannot decide alone.
LEAST_VARIANCE = 0.0025

_UPPER, _LOWER, _DIGIT, _SYMBOL, _POINT = (np.isin(np.arange(256), np.frombuffer(x, np.uint8)) for x in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"#$%&*+/<=>@[\\]^_`{|}~!", b".,;:?'\"()-"))


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text; an empty text has zeros."""
    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][offsets]).astype(float)

    starts, ends, first = word_bounds(data, offsets)
    words = np.diff(first).astype(float)
    own = np.repeat(np.arange(len(words)), np.diff(first))
    hashes = span_hashes(data, starts, ends)
    order = np.lexsort((hashes, own))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (own[order][1:] != own[order][:-1])
    distinct = np.bincount(own[order][new], minlength=len(words))
    same = np.zeros(len(own), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (own[1:] == own[:-1])
    printed = np.maximum(per_text(data > 32), 1)
    upper = per_text(_UPPER[data])
    share = lambda table: np.sqrt(per_text(table[data]) / printed)
    some = np.maximum(words, 1)
    return np.column_stack([
        np.log1p(words) / 4, np.sqrt(upper / np.maximum(upper + per_text(_LOWER[data]), 1)), share(_DIGIT), share(_SYMBOL),
        share(_POINT), np.log1p(distinct) / np.log1p(some), np.log1p(printed / some), np.sqrt(np.bincount(own[same], minlength=len(words)) / some),
    ]) * (words > 0)[:, None]


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in chunks(batch.column("text")):
            x = _statistics(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(row, end - row), *(pa.array(c) for c in x.T)], ["id", *STATISTICS])


def document_statistics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The statistics of every whole text, one row per document, under the names in ``STATISTICS``."""
    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_run, f"id {dict(documents.dtypes)[id_col]}, " + ", ".join(f"{c} double" for c in STATISTICS))
            .withColumnRenamed("id", id_col))


@dataclass(frozen=True)
class QualityModel:
    """Per class: share of the training rows, means, and Cholesky factor of the covariance."""
    shares: tuple[float, float]
    means: tuple[np.ndarray, ...] = ()
    factors: tuple[np.ndarray, ...] = ()

    def score(self) -> Column:
        """Between 0 and 1 over the columns of ``document_statistics``; higher: class 1 is likelier."""
        if not self.factors:
            return F.lit(float(self.shares[1]))
        logs = []
        for share, mean, factor in zip(self.shares, self.means, self.factors):
            turn = np.linalg.inv(factor)
            parts = [sum((F.col(c) * float(w) for c, w in zip(STATISTICS, row) if w), F.lit(-float(row @ mean))) for row in turn]
            distance = sum((p * p for p in parts[1:]), parts[0] * parts[0])
            logs.append(distance * -0.5 + float(np.log(share) - np.log(np.diag(factor)).sum()))
        return 1 / (1 + F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), logs[0] - logs[1]))))


def fit_quality(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> QualityModel:
    """Fit the classifier on all labelled documents.

    Spark sums the statistics and their products per class; two rows of sums
    come to the driver. Rows with a label other than 0 or 1 are left out. With
    fewer than two rows of a class the score is the share of class 1 for every
    document, or 0.5 without any label.
    """
    labels = labels.select(id_col, F.col(label_col).cast("int").alias("_label")).where("_label in (0, 1)")
    pairs = [(i, j) for i in range(len(STATISTICS)) for j in range(i + 1)]
    rows = statistics.join(labels, id_col).groupBy("_label").agg(
        F.count("*").alias("n"), *(F.sum(c).alias(f"s{i}") for i, c in enumerate(STATISTICS)),
        *(F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])).alias(f"p{i}_{j}") for i, j in pairs)).collect()
    by = {r["_label"]: r for r in rows}
    total = sum(r["n"] for r in rows)
    counts = [by[k]["n"] if k in by else 0 for k in (0, 1)]
    if min(counts) < 2:
        return QualityModel((0.5, 0.5) if not total else (counts[0] / total, counts[1] / total))
    means, factors = [], []
    for k in (0, 1):
        mean = np.array([by[k][f"s{i}"] for i in range(len(STATISTICS))]) / counts[k]
        moments = np.zeros((len(mean), len(mean)))
        for i, j in pairs:
            moments[i, j] = moments[j, i] = by[k][f"p{i}_{j}"] / counts[k]
        spread = moments - np.outer(mean, mean)
        spread = (1 - SHRINKAGE) * spread + SHRINKAGE * np.diag(np.diag(spread)) + LEAST_VARIANCE * np.eye(len(mean))
        means.append(mean)
        factors.append(np.linalg.cholesky(spread))
    return QualityModel((counts[0] / total, counts[1] / total), tuple(means), tuple(factors))
