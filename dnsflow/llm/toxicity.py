"""Severity of toxic text by cumulative-link ordinal regression.

A document is the set of its words and of their first letters; the latter
catch endings that training never saw.  One weight per feature is shared by
all grades, and ordered thresholds cut the weighted sum into grades:
P(grade >= k) = sigmoid(sum - threshold k).  The sum of these chances is the
expected severity.

Training reads at most ``MAX_TRAINING_DOCS`` labelled documents and keeps the
``MAX_FEATURES`` features that stand out most in toxic ones.  Scoring reads
every document whole, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsflow.llm import text_arrays as ta

MAX_TRAINING_DOCS = 20_000
MAX_FEATURES = 5_000
MIN_TOXIC_DOCS = 4
MIN_LIFT = 5.0
PREFIX_BYTES = (4, 5)
TOXIC_FROM = 0.5

_WORD_BYTES = ta.alphanumeric_table()


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, and where each text begins."""
    data, bounds = ta.buffers(column)
    kinds = [ta.words(data, bounds, _WORD_BYTES, prefix) for prefix in (None, *PREFIX_BYTES)]
    values = np.concatenate([ta.mix(x.hashes + np.uint64(k)) for k, x in enumerate(kinds)])
    return ta.distinct_in_text(values, np.tile(kinds[0].text_of, len(kinds)), len(column))


@dataclass
class SeverityModel:
    features: np.ndarray  # ascending
    weights: np.ndarray
    thresholds: np.ndarray  # ascending

    def present(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The model's features in each text: texts and feature numbers."""
        values, first = _features(column)
        if not len(self.features):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.features, values), len(self.features) - 1)
        hit = self.features[at] == values
        return np.repeat(np.arange(len(column)), np.diff(first))[hit], at[hit]

    def severity(self, column: pa.Array) -> np.ndarray:
        text, feature = self.present(column)
        total = np.bincount(text, self.weights[feature], minlength=len(column))
        return _chances(total, self.thresholds).sum(axis=1)


def _chances(total: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """P(grade >= k) for each k from 1."""
    return 1 / (1 + np.exp(-np.clip(total[:, None] - thresholds[None, :], -30, 30)))


def fit_ordinal(doc: np.ndarray, feature: np.ndarray, grade: np.ndarray, n_features: int, steps: int = 400,
                precision: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest posterior likelihood, by Adam steps.

    The weights' prior is normal with the given ``precision``.
    ``doc`` and ``feature`` pair up the features that are present.  The first
    threshold is free and the gaps between thresholds are exponentials, so
    they stay in order.
    """
    top = int(grade.max(initial=0))
    if top == 0:
        return np.zeros(n_features), np.full(1, 30.0)
    rows = np.arange(len(grade))
    values = np.zeros(n_features + top)
    values[n_features] = 2.0
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        gaps = np.exp(values[n_features + 1 :])
        thresholds = values[n_features] + np.concatenate(([0.0], np.cumsum(gaps)))
        above = _chances(np.bincount(doc, values[feature], minlength=len(grade)), thresholds)
        # chance of a grade: that of reaching it less that of reaching the next
        reach = np.concatenate((np.ones((len(grade), 1)), above, np.zeros((len(grade), 1))), axis=1)
        slope = reach * (1 - reach)
        chance = np.maximum(reach[rows, grade] - reach[rows, grade + 1], 1e-12)
        by_total = (slope[rows, grade + 1] - slope[rows, grade]) / chance
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grade, slope[rows, grade] / chance)
        np.add.at(by_threshold, grade + 1, -slope[rows, grade + 1] / chance)
        by_threshold = by_threshold[1:-1]
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate((
            np.bincount(feature, by_total[doc], minlength=n_features) / len(grade) + precision / len(grade) * values[:n_features],
            [later[0] / len(grade)], later[1:] * gaps / len(grade)))
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        values -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(values[n_features + 1 :])
    return values[:n_features], values[n_features] + np.concatenate(([0.0], np.cumsum(gaps)))


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other documents that hold each feature."""
    for batch in batches:
        for part in ta.slices(batch, "text"):
            values, first = _features(part.column("text"))
            toxic = np.repeat(np.array(part.column("grade")) > 0, np.diff(first))
            distinct, which = np.unique(values, return_inverse=True)
            n = np.bincount(which, minlength=len(distinct))
            n_toxic = np.bincount(which[toxic], minlength=len(distinct))
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n_toxic), pa.array(n)],
                                             ["feature", "n_toxic", "n"])


def fit_severity(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> SeverityModel:
    """Train on up to ``max_docs`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic``: 0 for clean and 1, 2, ... for
    rising grades.  Where it tells only toxic from clean, toxic documents are
    graded by how many toxic features they hold, in thirds.  Rows with a null
    are passed over, and of several labels for a document the highest holds.
    """
    sample = (
        labels.select(F.col("doc_id"), F.col("toxic").cast("int").alias("grade")).where("doc_id is not null and grade >= 0")
        .groupBy("doc_id").agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    )
    train = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    train = train.select("text", "grade").where("text is not null")
    n_docs, n_toxic = train.agg(F.count("*"), F.count_if(F.col("grade") > 0)).first()
    share = n_toxic / max(n_docs, 1)
    lift = (F.col("n_toxic") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share) + 1e-9))
    chosen = (
        train.mapInArrow(_tally, "feature long, n_toxic long, n long")
        .groupBy("feature").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n"))
        .where((F.col("n_toxic") >= MIN_TOXIC_DOCS) & (lift >= MIN_LIFT) & (F.col("n_toxic") > 0.5 * F.col("n")))
        .orderBy(lift.desc(), "feature").limit(MAX_FEATURES)
    )
    features = np.sort(np.array([r.feature for r in chosen.collect()], np.int64).view(np.uint64))
    model = SeverityModel(features, np.zeros(len(features)), np.zeros(1))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text"):
                text, feature = model.present(part.column("text"))
                first = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(first), pa.array(feature))
                yield pa.RecordBatch.from_arrays([part.column("grade"), lists], ["grade", "features"])

    rows = train.mapInArrow(present, "grade int, features array<long>").collect()
    grade = np.array([r.grade for r in rows], np.int64)
    held = np.array([len(r.features) for r in rows], np.int64)
    doc = np.repeat(np.arange(len(rows)), held)
    feature = np.array([x for r in rows for x in r.features], np.int64)
    if grade.max(initial=0) == 1:
        thirds = np.quantile(held[grade == 1], [1 / 3, 2 / 3])
        grade = np.where(grade == 1, 1 + np.searchsorted(thirds, held), 0)
        grade = np.unique(grade, return_inverse=True)[1] + (0 if (grade == 0).any() else 1)
    model.weights, model.thresholds = fit_ordinal(doc, feature, grade, len(features))
    return model


def toxicity(docs: DataFrame, model: SeverityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, expected ``severity``, and whether it is ``toxic``.

    Null and wordless texts score as texts without toxic features.  Other
    columns are not read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text"):
                severity = model.severity(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(severity), pa.array(severity >= toxic_from)],
                                                 ["doc_id", "severity", "toxic"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, f"doc_id {dict(texts.dtypes)['doc_id']}, severity double, toxic boolean")


def without_toxic(docs: DataFrame, model: SeverityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``docs`` without those whose expected severity is ``toxic_from`` or more.

    Only texts go to the Python workers, and only verdicts come back.
    """
    @F.arrow_udf("boolean")
    def clean(text: pa.Array) -> pa.Array:
        parts = ta.slices(pa.RecordBatch.from_arrays([text], ["text"]), "text")
        severity = [model.severity(part.column("text")) for part in parts]
        return pa.array(np.concatenate([np.zeros(0), *severity]) < toxic_from)

    return docs.where(clean(F.col("text").cast("string")))
