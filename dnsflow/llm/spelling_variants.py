"""Groups of words that differ by one letter, named after their most common spelling.

A word's letters are counted in groups.  One inserted, deleted or replaced letter
raises at most one of these counts by one and lowers at most one by one.  The
words form a trie whose levels are the counts of successive groups.  A search
for near words goes down this trie depth first and may spend a surplus of one
and a deficit of one on its way; the words at the leaves it reaches are compared
letter by letter.

The upper levels of the trie are Spark partitions: every word is sent to the
nodes in reach of it, and each node is searched by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsflow.llm.tables import saved

# All letters from A to Z and from U+00C0 to U+00FF; no word holds others.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
FORM_FACTOR = 10
# Letters counted together, by level of the trie.  All others make up its last level.
GROUPS = ("e", "a", "i", "n", "t", "r", "os", "lhd", "cum")
MAX_NODE_WORDS = 20_000
MIN_DEPTH, MAX_DEPTH = 3, 6
_DIGIT_BITS = 6
_COMPARED = 1 << 22
_BASE = np.uint64(0x9E3779B97F4A7C55)

_GROUP_OF = np.full(256, len(GROUPS), np.int64)
for _k, _letters in enumerate(GROUPS):
    _GROUP_OF[np.frombuffer(_letters.encode("latin-1"), np.uint8)] = _k


def words_of(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for every run of ``min_letters`` or more letters, with A-Z lower-cased.

    Null and empty texts have no words.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower)


def _node(depth: int) -> Column:
    """Number of a word's trie node at ``depth``: the counts of the first groups as digits."""
    counts = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in GROUPS[:depth]]
    # Counts beyond a digit carry over, which keeps the distances between nodes.
    return sum((F.shiftleft(n.cast("long"), _DIGIT_BITS * (depth - 1 - k)) for k, n in enumerate(counts)), F.lit(0).cast("long"))


def _depth(words: DataFrame) -> int:
    """The first level of the trie where no node has more than ``MAX_NODE_WORDS`` words."""
    for depth in range(MIN_DEPTH, MAX_DEPTH):
        largest = words.groupBy(_node(depth).alias("node")).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= MAX_NODE_WORDS:
            return depth
    return MAX_DEPTH


def _reach(depth: int) -> list[int]:
    """From a node to those that one change leads to, but only upwards: the other side finds the rest."""
    digits = [1 << _DIGIT_BITS * (depth - 1 - k) for k in range(depth)]
    return digits + [more - less for k, more in enumerate(digits) for less in digits[k + 1 :]]


class _Words:
    """Letter-group counts of many words, and hashes of their halves."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.size = np.fromiter(map(len, words), np.int64, len(words))
        self._end = np.cumsum(self.size)
        letters = self._letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        owner = np.repeat(np.arange(len(words)), self.size)
        slots = len(GROUPS) + 1
        self.counts = np.bincount(owner * slots + _GROUP_OF[letters], minlength=len(words) * slots).reshape(-1, slots)
        powers = np.multiply.accumulate(np.full(self.size.max(initial=0) + 1, _BASE))
        at = np.arange(len(letters)) - (self._end - self.size)[owner]
        values = letters.astype(np.uint64)
        self._from_start = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers[at])))
        self._from_end = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers[self.size[owner] - at])))

    def halves(self, which: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first and of the last ``size`` letters of the words ``which``."""
        end = self._end[which]
        start = end - self.size[which]
        return (self._from_start[start + size] - self._from_start[start], self._from_end[end] - self._from_end[end - size])

    def _spelled(self, which: np.ndarray, size: int) -> np.ndarray:
        return self._letters[(self._end - self.size)[which][:, None] + np.arange(size)]

    def one_letter_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Does one inserted, deleted or replaced letter turn ``a`` into ``b``?  Each array's words are of one length."""
        if len(a) == 0:
            return np.zeros(0, bool)
        if self.size[a[0]] > self.size[b[0]]:
            a, b = b, a
        size = self.size[a[0]]
        short, long = self._spelled(a, size), self._spelled(b, self.size[b[0]])
        if short.shape == long.shape:
            return (short != long).sum(axis=1) == 1
        before = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
        after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
        return before + after >= size

    def pairs(self, leaf: np.ndarray, seekers: np.ndarray, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of a ``leaf`` and seekers that are one letter apart.

        One change leaves the first or the last half of the shorter word as it is.
        All words of a leaf have the same length.
        """
        length = self.size[leaf[0]]
        step = max(1, _COMPARED // (len(leaf) * length))
        for other in (length - 1, length, length + 1):
            of_length = seekers[self.size[seekers] == other]
            half = min(length, other) // 2
            first, last = self.halves(leaf, half)
            for at in range(0, len(of_length), step):
                part = of_length[at : at + step]
                part_first, part_last = self.halves(part, half)
                alike = (first[:, None] == part_first) | (last[:, None] == part_last)
                alike &= ~own[part] | (leaf[:, None] < part)  # own words meet twice
                i, j = alike.nonzero()
                near = self.one_letter_apart(leaf[i], part[j])
                yield leaf[i[near]], part[j[near]]


def _leaves(counts: np.ndarray, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each leaf of the trie of the ``own`` words, with the words that reach it within budget."""
    members = np.flatnonzero(own)
    if not len(members):
        return
    members = members[np.lexsort(counts[members].T[::-1])]
    trie = counts[members]
    nothing = np.zeros(len(counts), np.int64)
    stack = [(0, len(members), 0, np.arange(len(counts)), nothing, nothing)]
    while stack:
        low, high, level, seekers, surplus, deficit = stack.pop()
        # Where a single path is left, go down to its leaf at once.
        alone = (trie[low, level:] == trie[high - 1, level:]).all()
        width = trie.shape[1] - level if alone else 1
        values = trie[low:high, level]
        cuts = [0, high - low] if alone else [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), high - low]
        for start, end in zip(cuts, cuts[1:]):
            change = trie[low + start, level : level + width] - counts[seekers, level : level + width]
            more = surplus + np.maximum(change, 0).sum(axis=1)
            less = deficit + np.maximum(-change, 0).sum(axis=1)
            near = (more <= 1) & (less <= 1)
            if not near.any():
                continue
            if level + width == trie.shape[1]:
                yield members[low + start : low + end], seekers[near]
            else:
                stack.append((low + start, low + end, level + width, seekers[near], more[near], less[near]))


def _near_words(node: pd.DataFrame) -> pd.DataFrame:
    """Near pairs of one node's own words, and between these and its visitors."""
    words, n, own = node["word"].to_numpy(), node["n"].to_numpy(), node["own"].to_numpy()
    table = _Words(words)
    found = [pair for leaf, seekers in _leaves(table.counts, own) for pair in table.pairs(leaf, seekers, own)]
    a, b = np.concatenate([np.zeros((2, 0), np.int64), *(np.array(pair) for pair in found)], axis=1)
    return pd.DataFrame({"word": words[np.concatenate((a, b))], "near": words[np.concatenate((b, a))], "near_n": n[np.concatenate((b, a))]})


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word, near, near_n`` of distinct ``words`` (``word, n``) that are one letter apart.

    The words need at least six letters, all of them in ``LETTERS``.
    """
    depth = _depth(words)
    steps = F.array(F.lit(0).cast("long"), *(F.lit(x).cast("long") for x in _reach(depth)))
    sent = words.select("word", "n", _node(depth).alias("home"), F.explode(steps).alias("step"))
    sent = sent.select((F.col("home") + F.col("step")).alias("node"), "word", "n", (F.col("step") == 0).alias("own"))
    return sent.groupBy("node").applyInPandas(_near_words, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      factor: int = FORM_FACTOR) -> DataFrame:
    """Per distinct word: its count ``n``, its near words ``n_near``, its ``form`` and its ``root``.

    ``words`` has one row per occurrence, and null words are passed over.  Words
    shorter than ``min_letters`` (six or more) or seen fewer than ``min_count``
    times are left out.  A word's ``form`` is its most common near word, the first
    in code-point order among equals, if that occurs at least ``factor`` times as
    often; else null.  ``root`` is where the forms lead to in the end, the word
    itself if it has none.
    """
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = saved(counted.where(F.col("n") >= min_count), "spelling_words")
    best = near_words(counted).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    common = -F.col("best.minus_n") >= factor * F.col("n")
    found = counted.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.minus_n")).alias("form_n"))
    found = saved(found, "spelling_forms")
    # Counts rise from form to form, so there are no circles; each round doubles the distance covered.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                              F.col("next").isNotNull().alias("moved")), "spelling_roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
