"""Quality scores from a regularised quadratic discriminant.

Documents are described by a few statistics of their text, transformed to be
closer to normal.  Each class keeps its own mean and covariance, shrunk towards
the pooled one, and a document's score compares its log densities under both
classes.  Spark sums the moments of all labelled rows; the driver only sees these
few numbers, and factors each covariance once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.common import read, stored
from reachlens.llm.quality_rules import with_counts, with_ratios

FEATURES = ("size", "word_length", "symbols", "dup_lines", "repeats", "line_words")
SHRINKAGE = 0.2
#: Added to every variance, in squared units of the pooled standard deviation.
FLOOR = 0.05
THRESHOLD = 0.3


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the transformed statistics of every row's text; texts without words have zeros."""
    ratios = with_ratios(with_counts(docs.select("doc_id", "text")))
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return ratios.select(
        "doc_id",
        F.log1p("n_words").alias("size"),
        F.log1p(per("word_chars", "n_words")).alias("word_length"),
        F.sqrt("symbol_ratio").alias("symbols"),
        F.sqrt("dup_line_ratio").alias("dup_lines"),
        F.sqrt("repeat_ratio").alias("repeats"),
        F.log1p(per("n_words", "n_lines")).alias("line_words"),
    )


@dataclass
class Discriminant:
    """Means and inverse Cholesky factors of both classes, and what does not depend on the document."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    offset: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        far = [(((rows - mean) @ factor.T) ** 2).sum(axis=1) for mean, factor in zip(self.means, self.factors)]
        return 1 / (1 + np.exp(np.clip((far[1] - far[0]) / 2 - self.offset, -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | float:
    """The discriminant of rows with statistics and a ``label`` of 0 or 1.

    With one class only, or none, that class's share (or 0.5) is returned: the
    score of every document.
    """
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(FEATURES) for b in FEATURES[: i + 1]]
    sums = labelled.groupBy("label").agg(F.count("*"), *[F.sum(f) for f in FEATURES], *products).collect()
    by_label = {int(row[0]): row for row in sums if row[0] in (0, 1)}
    if len(by_label) < 2:
        return float(next(iter(by_label), 0.5))
    d = len(FEATURES)
    counts, means, covariances = [], [], []
    for label in (0, 1):
        n, *moments = by_label[label][1:]
        mean = np.array(moments[:d]) / n
        square = np.zeros((d, d))
        square[np.tril_indices(d)] = np.array(moments[d:]) / n
        square = square + np.tril(square, -1).T
        counts.append(n)
        means.append(mean)
        covariances.append(square - np.outer(mean, mean))
    pooled = np.average(covariances, axis=0, weights=counts)
    spread = np.var([means[0], means[1]], axis=0) + np.diag(pooled)
    factors, log_sizes = [], []
    for covariance in covariances:
        shrunk = (1 - shrinkage) * covariance + shrinkage * pooled + np.diag(FLOOR * spread + 1e-9)
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        log_sizes.append(np.log(np.diag(lower)).sum())
    return Discriminant(means, factors, log_sizes[0] - log_sizes[1] + np.log(counts[1] / counts[0]))


def score(features: DataFrame, model: Discriminant | float) -> DataFrame:
    """``doc_id, score`` of every row of statistics."""
    if isinstance(model, float):
        return features.select("doc_id", F.lit(model).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([batch[f].to_numpy(zero_copy_only=False) for f in FEATURES], axis=1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(rows))], ["doc_id", "score"])

    return features.mapInArrow(run, f"doc_id {features.schema['doc_id'].dataType.simpleString()}, score double")


def classify(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, score and predicted class of every row of ``docs``, learnt from ``labels`` (doc_id, label).

    Labels that are NULL or belong to no document are ignored.  NULL and empty
    texts are scored like any other, from zeros; repeated rows are scored each.
    """
    features = stored(statistics(docs), "text-statistics")
    known = labels.select(F.col("doc_id").alias("__id"), "label").filter("label is not null")
    model = fit(features.join(known, F.col("doc_id") == F.col("__id")))
    return score(features, model).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read(spark, data_dir, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = classify(read(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
