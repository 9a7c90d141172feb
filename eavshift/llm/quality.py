"""Text quality by regularised quadratic discriminant analysis over document statistics.

Each class is a normal distribution of the transformed statistics, with its own
covariance shrunk towards the common one. The score follows from the difference
of the two log densities, whose Mahalanobis distances use the Cholesky factors
computed once when fitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavshift.llm.text import chunks, utf8, words

SHRINKAGE = 0.2  # weight of the common covariance in each class's
RIDGE = 1e-3  # added to every variance
STATISTICS = ("words", "word_length", "upper", "digits", "marks", "repeats", "distinct", "lines")

_KINDS = np.zeros((5, 256), bool)
_KINDS[0, 65:91] = True  # upper-case letters
_KINDS[1, 48:58] = True  # digits
_KINDS[2, [*b"!#$%&*+/<=>@[\\]^_`{|}~"]] = True  # marks that prose has few of
_KINDS[3, 10] = True  # line ends
_KINDS[4, 33:] = True  # all but white space


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text, one column per name in STATISTICS; shares enter as square roots, counts as logarithms."""
    data, first = utf8(texts)
    upper, digits, marks, lines, ink = (
        np.diff(np.r_[0, np.cumsum(kind[data], dtype=np.int64)][first]) for kind in _KINDS)
    hashes, at = words(data, first)
    n = np.diff(at)
    text = np.repeat(np.arange(len(n)), n)
    same = np.r_[False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])]
    repeats = np.bincount(text[same], minlength=len(n))
    order = np.lexsort((hashes, text))
    new = np.r_[True, (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])][:len(text)]
    distinct = np.bincount(text[order][new], minlength=len(n))
    total, ink = np.maximum(n, 1), np.maximum(ink, 1)
    return np.stack([
        np.log1p(n), np.log1p(ink / total), np.sqrt(upper / ink), np.sqrt(digits / ink), np.sqrt(marks / ink),
        np.sqrt(repeats / total), np.log(np.maximum(distinct, 1)) / np.log(total + 1.0), np.sqrt(lines / total)], axis=1)


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and constant terms of the classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    @classmethod
    def fit(cls, count: np.ndarray, total: np.ndarray, products: np.ndarray) -> Discriminant:
        """From each class's number of rows, sums of the statistics and sums of their products."""
        means = total / count[:, None]
        own = products / count[:, None, None] - means[:, :, None] * means[:, None, :]
        common = np.tensordot(count / count.sum(), own, 1)
        own = (1 - SHRINKAGE) * own + SHRINKAGE * common + RIDGE * np.eye(total.shape[1])
        factors = np.linalg.cholesky(own)
        logs = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        return cls(means, np.linalg.inv(factors), np.log(count / count.sum()) - logs)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        density = [c - (((rows - m) @ f.T) ** 2).sum(axis=1) / 2
                   for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``statistics``, one number per name in STATISTICS, in place of ``text``.

    Only the whole ``text`` counts; null counts as empty.
    """
    kept = docs.drop("statistics")
    schema = kept.drop("text").withColumn("statistics", F.array(F.lit(0.5))).schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                values = statistics(part["text"]).ravel()
                ends = np.arange(part.num_rows + 1, dtype=np.int32) * len(STATISTICS)
                rest = part.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                    [*rest.schema.names, "statistics"])

    return kept.mapInArrow(rows, schema)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))


def fit_quality(labelled: DataFrame) -> Discriminant | None:
    """Learn from ``labelled(statistics, quality)``, quality 0 or 1; None if a class has no rows. Other labels are ignored."""
    size = len(STATISTICS)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((2, (size + 1) ** 2))
        for batch in batches:
            rows = np.c_[np.ones(batch.num_rows), _matrix(batch)]
            label = batch["quality"].to_numpy(zero_copy_only=False)
            table += [(rows[label == c].T @ rows[label == c]).ravel() for c in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array(list(table))], ["quality", "sums"])

    parts = (
        labelled.where("quality in (0, 1)").select("statistics", F.col("quality").cast("long"))
        .mapInArrow(sums, "quality long, sums array<double>")
        .select("quality", F.posexplode("sums")).groupBy("quality", "pos").agg(F.sum("col").alias("sum")).collect()
    )
    table = np.zeros((2, (size + 1) ** 2))
    for r in parts:
        table[r["quality"], r["pos"]] = r["sum"]
    table = table.reshape(2, size + 1, size + 1)
    if not table[:, 0, 0].all():
        return None
    return Discriminant.fit(table[:, 0, 0], table[:, 0, 1:], table[:, 1:, 1:])


def score_quality(measured: DataFrame, model: Discriminant | None, out: str = "score") -> DataFrame:
    """Add ``out``, the probability that a text is of good quality, replacing a column of that name.

    ``measured`` has the column ``statistics``. An empty text is scored like
    any other. Without a model every score is 0.5.
    """
    kept = measured.drop(out)
    schema = kept.withColumn(out, F.lit(0.5)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = model.score(_matrix(batch)) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value)], [*batch.schema.names, out])

    return kept.mapInArrow(score, schema)
