"""Text quality learned from trusted good documents and unlabelled text.

A logistic model is fitted by positive-unlabelled learning: no document needs to
be known as bad.  The risk of calling bad text good is that of the unlabelled
text less the share which its good documents must have in it.  That difference
can't be negative, so it counts as 0 where the sample makes it so.  The share of
good documents is estimated from the scores: at the top, where hardly a bad
document scores, unlabelled text thins out in proportion to it.

A document's features describe the make-up of its whole text: kinds of
characters, lengths and repeats of words.  Every step of the fit is one sum over
the features of all documents, added up by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsflow.llm import text_arrays as ta
from dnsflow.llm.tables import saved

GOOD_FROM = 0.3
PENALTY = 1e-4
MAX_STEPS = 30
LEAST_GAIN = 1e-6
STEP_SIZES = (1.0, 0.5, 0.2, 0.05)
LIMIT = 6.0  # standard deviations that a feature can lie from its mean
_BINS = 2_000
_MIN_TOP = 0.05  # share of the trusted documents that the top of the scores has to hold

# Bytes counted together; the first match holds.  Those of the last two make up non-ASCII characters.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,", b"!?", b"'\"-:;()",
         b"|", bytes(range(0x80)), bytes(range(0x80, 0xC0)), bytes(range(0xC0, 0x100)))
_KIND_OF = np.zeros(256, np.int64)
for _k, _bytes in reversed(list(enumerate(KINDS))):
    _KIND_OF[np.frombuffer(_bytes, np.uint8)] = _k
_WORD_BYTES = ta.byte_table(ta.WHITE_SPACE)


def _kinds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bytes of each kind in each text."""
    found = np.zeros((len(bounds) - 1, len(KINDS)), np.int64)
    for at in range(0, len(data), ta.WINDOW):
        part = data[at : at + ta.WINDOW]
        text = np.repeat(np.arange(len(found)), np.diff(np.clip(bounds, at, at + len(part))))
        low = int(text[0])
        slots = np.bincount((text - low) * len(KINDS) + _KIND_OF[part])
        rows = -(-len(slots) // len(KINDS))
        found[low : low + rows] += np.pad(slots, (0, rows * len(KINDS) - len(slots))).reshape(rows, -1)
    return found


def text_features(column: pa.Array) -> np.ndarray:
    """One row per text; null and empty texts have the same."""
    data, bounds = ta.buffers(column)
    kinds = _kinds(data, bounds)
    size = np.maximum(np.diff(bounds), 1)
    words = ta.words(data, bounds, _WORD_BYTES)
    n = np.maximum(words.counts, 1)
    distinct = np.diff(ta.distinct_in_text(words.hashes, words.text_of, len(column))[1].astype(np.int64))
    again = (words.hashes[1:] == words.hashes[:-1]) & (words.text_of[1:] == words.text_of[:-1])
    again = np.bincount(words.text_of[1:][again], minlength=len(column))
    letters = np.bincount(words.text_of, words.ends - words.starts, minlength=len(column))
    return np.column_stack((np.sqrt(kinds / size[:, None]), np.log1p(words.counts), np.log1p(letters / n), distinct / n, np.sqrt(again / n)))


def _total(rows: DataFrame, terms: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``terms(features, trusted)`` over all batches of ``rows``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        for batch in batches:
            if batch.num_rows:
                more = terms(_matrix(batch), np.array(batch.column("trusted"), bool))
                total = more + (total if len(total) else 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    sums = rows.select("features", "trusted").mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value"))
    return np.array([value for _, value in sorted(map(tuple, sums.collect()))])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)


def _log_loss(score: np.ndarray) -> np.ndarray:
    """Loss of calling a document good with this ``score``."""
    return np.logaddexp(0, -score)


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Features in standard deviations, their squares and a constant."""
        x = np.clip((features - self.mean) / self.spread, -LIMIT, LIMIT)
        return np.column_stack((x, x * x, np.ones(len(x))))

    def score(self, features: np.ndarray) -> np.ndarray:
        return self.inputs(features) @ self.weights


def _fit(rows: DataFrame, model: QualityModel, n: int, n_trusted: int) -> None:
    """Lower the model's non-negative risk by Newton steps until that gains nothing."""
    size = len(model.weights)

    def terms_of(candidates: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        def terms(features: np.ndarray, trusted: np.ndarray) -> np.ndarray:
            x = model.inputs(features)
            good = x[trusted]
            out = []
            for weights in candidates:
                score, of_good = x @ weights, good @ weights
                chance, of_good_chance = np.exp(-_log_loss(score)), np.exp(-_log_loss(of_good))
                slope = chance * (1 - chance)
                out += [[_log_loss(of_good).sum(), _log_loss(-of_good).sum(), _log_loss(-score).sum()],
                        good.sum(axis=0), of_good_chance @ good, chance @ x, ((x * slope[:, None]).T @ x).ravel()]
            return np.concatenate(out)

        return terms

    def measured(candidates: np.ndarray) -> list[tuple[float, np.ndarray]]:
        """Risk of each candidate, and the next step down from it."""
        out = []
        for weights, sums in zip(candidates, _total(rows, terms_of(candidates)).reshape(len(candidates), -1)):
            good_missed, good_called_bad, all_called_good = sums[:3] / (n_trusted, n_trusted, n)
            good, good_chance, chance = sums[3 : 3 + 3 * size].reshape(3, size) / np.array([[n_trusted], [n_trusted], [n]])
            bad_called_good = all_called_good - model.prior * good_called_bad
            risk = model.prior * good_missed + max(0.0, bad_called_good) + PENALTY / 2 * weights @ weights
            slope = model.prior * (good_chance - good) + (chance - model.prior * good_chance if bad_called_good > 0 else 0) + PENALTY * weights
            bend = sums[3 + 3 * size :].reshape(size, size) / n + PENALTY * np.eye(size)
            out.append((risk, np.linalg.solve(bend, slope)))
        return out

    risk, step = measured(np.array([model.weights]))[0]
    for _ in range(MAX_STEPS):
        candidates = np.array([model.weights - share * step for share in STEP_SIZES])
        found = measured(candidates)
        best = min(range(len(found)), key=lambda k: found[k][0])
        if found[best][0] > risk - LEAST_GAIN:
            return
        model.weights, (risk, step) = candidates[best], found[best]


def _estimated_prior(rows: DataFrame, model: QualityModel, n: int, n_trusted: int) -> float:
    """Share of good documents: the least ratio of all to trusted ones among the top scores."""
    def terms(features: np.ndarray, trusted: np.ndarray) -> np.ndarray:
        place = (np.exp(-_log_loss(model.score(features))) * (_BINS - 1)).astype(np.int64)
        return np.concatenate([np.bincount(x, minlength=_BINS) for x in (place, place[trusted])]).astype(float)

    of_all, of_trusted = _total(rows, terms).reshape(2, _BINS)[:, ::-1].cumsum(axis=1) / [[n], [n_trusted]]
    top = of_trusted >= _MIN_TOP
    noise = np.sqrt(1 / n) + np.sqrt(1 / n_trusted)
    best = np.argmin((of_all[top] + noise) / of_trusted[top])
    return float(np.clip((of_all[top] / of_trusted[top])[best], 0.01, 0.99))


def quality_scores(docs: DataFrame, trusted: DataFrame, good_from: float = GOOD_FROM) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the ``score`` (chance to be good) and whether it is ``good``.

    ``trusted`` holds the ``doc_id`` of documents known to be good.  Ids in it that
    repeat, are null or name no document change nothing.  Texts alone decide
    the score, so equal texts score alike; null texts count as empty.  Without a
    trusted document nothing can be learned, and every score is 0.5.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text"):
                features = text_features(part.column("text"))
                first = pa.array(np.arange(len(features) + 1, dtype=np.int32) * features.shape[1])
                lists = pa.ListArray.from_arrays(first, pa.array(features.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "features"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = dict(texts.dtypes)["doc_id"]
    known = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("known", F.lit(True))
    rows = texts.mapInArrow(describe, f"doc_id {kind}, features array<double>").join(known, "doc_id", "left")
    rows = saved(rows.select("doc_id", "features", F.coalesce("known", F.lit(False)).alias("trusted")), "quality_features")
    n, n_trusted = rows.agg(F.count(F.lit(1)), F.count_if("trusted")).first()
    if n_trusted == 0:
        return rows.select("doc_id", F.lit(0.5).alias("score"), F.lit(0.5 >= good_from).alias("good"))
    sums, squares = _total(rows, lambda x, _: np.concatenate((x.sum(axis=0), (x * x).sum(axis=0)))).reshape(2, -1) / n
    spread = np.sqrt(np.maximum(squares - sums**2, 0))
    model = QualityModel(sums, np.where(spread > 1e-6, spread, 1.0), np.zeros(2 * len(sums) + 1), 0.5)
    _fit(rows, model, n, n_trusted)
    model.prior = _estimated_prior(rows, model, n, n_trusted)
    _fit(rows, model, n, n_trusted)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = np.exp(-_log_loss(model.score(_matrix(batch))))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array(score >= good_from)],
                                                 ["doc_id", "score", "good"])

    return rows.select("doc_id", "features").mapInArrow(judge, f"doc_id {kind}, score double, good boolean")
