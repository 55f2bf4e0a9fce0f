"""Score documents by how much more they read like a target text than like the corpus.

Two bigram models, one of the target documents and one of the whole corpus,
count words and pairs of words.  The corpus counts are scaled to the target's
size, so both models smooth alike.  A document's score is the mean, over its
words, of the target model's loss less the background model's; the lower, the
closer to the target.  A document's own words are taken out of the counts
first, so that target documents gain nothing from having been counted.

Every distinct word and pair has a count of its own, so the model grows with
the corpus and no task holds all of it.  Documents are dealt into groups.  Each
group counts its own terms and asks for their totals, in one row for each range
of hashes; each range adds up what it gets and answers every group.  A common
word is one number in a group's row, so no task gathers its occurrences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsflow.llm import text_arrays as ta
from dnsflow.llm.tables import narrow, saved

GROUP_BYTES = 4 << 20
RANGE_BYTES = 32 << 20  # of text for each range of hashes
MIN_RANGE_BITS = 8
PRIOR_WORDS = 2.0

_WORD_BYTES = ta.alphanumeric_table()
_ASKED = "part long, range long, terms binary, counts binary"
_ANSWERS = "part long, range long, n_terms long, counts binary, n_distinct long, target_words long, all_words long"


class _Terms:
    """The distinct words (even numbers) and pairs (odd) of some texts, in order, and where they occur."""

    def __init__(self, texts: pa.ChunkedArray):
        found = ta.words(*ta.buffers(texts), _WORD_BYTES)
        self.n_words, self.text_of = found.counts, found.text_of
        self.opens = np.zeros(len(found.hashes), bool)  # words with none before them
        self.opens[found.first[:-1][found.counts > 0]] = True
        before = np.concatenate((found.hashes[:1], found.hashes[:-1]))
        pairs = ta.mix(before * np.uint64(0xD6E8FEB86659FD93) + found.hashes) | np.uint64(1)
        words = found.hashes & ~np.uint64(1)
        self.distinct, which = np.unique(np.concatenate((words, np.where(self.opens, words, pairs))), return_inverse=True)
        self.word, self.pair = which[: len(words)], which[len(words) :]

    def counts(self, target: np.ndarray) -> np.ndarray:
        """How often each term occurs in target texts, and in all."""
        use = np.concatenate((self.word, self.pair[~self.opens]))
        chosen = target[np.concatenate((self.text_of, self.text_of[~self.opens]))]
        return np.stack([np.bincount(x, minlength=len(self.distinct)) for x in (use[chosen], use)])

    def own(self, terms: np.ndarray) -> np.ndarray:
        """How often each of ``terms`` occurs in its own text."""
        _, which, times = np.unique((self.text_of << 32) | terms, return_inverse=True, return_counts=True)
        return times[which]


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones, and so on: sorted or small numbers compress well so."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: bytes, width: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).reshape(-1).view(f"u{width}")


def _packed(counts: np.ndarray) -> bytes:
    """Both rows of counts, in the narrowest integers that hold them."""
    return _planes(counts.astype(np.min_scalar_type(int(counts.max(initial=0)))))


def _unpacked(counts: bytes, n: int) -> np.ndarray:
    return _from_planes(counts, len(counts) // (2 * n) if n else 1).reshape(2, n).astype(np.int64)


def _asker(range_bits: int):
    def ask(docs: pa.Table) -> pa.Table:
        terms = _Terms(docs.column("text"))
        counts = terms.counts(np.array(docs.column("target"), bool))
        n = 1 << range_bits
        begins = np.arange(n, dtype=np.uint64) << np.uint64(64 - range_bits)
        at = [*np.searchsorted(terms.distinct, begins).tolist(), len(terms.distinct)]
        spans = list(zip(at[:-1], at[1:], strict=True))
        return pa.table({
            "part": pa.array([docs.column("part")[0].as_py()] * n, pa.int64()), "range": pa.array(range(n), pa.int64()),
            "terms": pa.array([_planes(terms.distinct[a:b]) for a, b in spans], pa.binary()),
            "counts": pa.array([_packed(counts[:, a:b]) for a, b in spans], pa.binary())})

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Add up one range's counts; every group gets the sums of its terms."""
    terms = [_from_planes(x, 8) for x in asked.column("terms").to_pylist()]
    counts = [_unpacked(x, len(t)) for x, t in zip(asked.column("counts").to_pylist(), terms, strict=True)]
    distinct, which = np.unique(np.concatenate(terms), return_inverse=True)
    sums = np.stack([np.bincount(which, x, len(distinct)) for x in np.concatenate(counts, axis=1)]).astype(np.int64)
    words = distinct & np.uint64(1) == 0
    ends = np.cumsum([len(x) for x in terms])
    answers = [_packed(sums[:, which[end - len(x) : end]]) for x, end in zip(terms, ends, strict=True)]
    same = [int(words.sum()), *sums[:, words].sum(axis=1).tolist()]
    return pa.table({
        "part": asked.column("part"), "range": asked.column("range"), "n_terms": pa.array([len(x) for x in terms], pa.int64()),
        "counts": pa.array(answers, pa.binary()),
        **{name: pa.array([x] * len(terms), pa.int64()) for name, x in zip(("n_distinct", "target_words", "all_words"), same, strict=True)}})


def _score(answers: pa.Table, docs: pa.Table) -> pa.Table:
    """Both models' losses for one group of documents, from the answers of all ranges."""
    answers = answers.sort_by("range")
    n_distinct, *totals = (sum(answers.column(x).to_pylist()) for x in ("n_distinct", "target_words", "all_words"))
    held_by = np.concatenate([_unpacked(x, n) for x, n in zip(
        answers.column("counts").to_pylist(), answers.column("n_terms").to_pylist(), strict=True)], axis=1)
    scale = (1.0, totals[0] / totals[1] if totals[0] and totals[1] else 1.0)
    size = totals[0] or totals[1]
    terms = _Terms(docs.column("text"))
    word, pair, n = terms.word, terms.pair, terms.n_words
    target = np.array(docs.column("target"), bool)[terms.text_of]
    own_word, own_pair = terms.own(word), terms.own(pair)
    before, own_before = (np.concatenate((x[:1], x[:-1])) for x in (word, own_word))
    losses = []
    for k in (0, 1):
        held = 1 if k else target
        seen = np.maximum(held_by[k][word] - own_word * held, 0) * scale[k]
        context = np.maximum(held_by[k][before] - own_before * held, 0) * scale[k]
        both = np.minimum(np.maximum(held_by[k][pair] - own_pair * held, 0) * scale[k], context)
        single = (seen + 1) / (size + n_distinct + 1)
        chance = np.where(terms.opens, single, (both + PRIOR_WORDS * single) / (context + PRIOR_WORDS))
        losses.append(np.bincount(terms.text_of, -np.log(chance), minlength=len(n)) / np.maximum(n, 1))
    return pa.table([docs.column("doc_id"), pa.array(n), *(pa.array(x, mask=n == 0) for x in (*losses, losses[0] - losses[1]))],
                    ["doc_id", "n_words", "target_loss", "background_loss", "score"])


def domain_scores(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, both models' loss per word in
    nats, and their difference ``score``; lower is closer to the target.

    ``target_ids`` holds the ``doc_id`` of target documents; ids that ``docs``
    lacks, repeated ids and nulls do no harm.  Texts without words, null ones
    too, get null losses and score.  With no target documents all scores are
    of a model that has seen nothing.  Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    ids = saved(target_ids.select("doc_id").where("doc_id is not null").distinct(), "target_ids")
    flagged = texts.join(narrow(ids).withColumn("target", F.lit(True)), "doc_id", "left").select(
        "doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = max(MIN_RANGE_BITS, (n_bytes // RANGE_BYTES).bit_length())
    # Rows of one id and text always come to the same group, so both passes deal them alike.
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_bytes // GROUP_BYTES + 1))
    parts = flagged.withColumn("part", part).groupBy("part")
    answers = parts.applyInArrow(_asker(range_bits), _ASKED).groupBy("range").applyInArrow(_answer, _ANSWERS)
    return answers.groupBy("part").cogroup(parts).applyInArrow(
        _score, f"doc_id {dict(texts.dtypes)['doc_id']}, n_words long, target_loss double, background_loss double, score double")
