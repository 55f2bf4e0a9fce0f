"""Find and remove benchmark text in training documents with a suffix automaton.

The words of all benchmark items build one generalised suffix automaton.  A
document's words stream through it, which gives at each word the length of the
longest benchmark passage that ends there.  A passage of ``window`` words, or
a whole shorter item, is contamination.  Stretches of a document whose
neighbouring words never stand together in any item cannot hold such a
passage; array look-ups skip them, so Python walks only likely stretches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsflow.llm import text_arrays as ta
from dnsflow.llm.tables import saved

WINDOW_WORDS = 10
MAX_COVERAGE = 0.5
BLOCK_CHARS = 1_000_000

_WORD_BYTES = ta.alphanumeric_table()


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return ta.mix(hashes[:-1] * np.uint64(0xD6E8FEB86659FD93) + hashes[1:])


def _known(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values if len(known) else np.zeros(len(values), bool)


class PassageAutomaton:
    """A generalised suffix automaton over the words of benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        found = ta.words(*ta.buffers(pa.array([text for _, text in items], pa.string())), _WORD_BYTES)
        sequences = [found.hashes[a:b].tolist() for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        self.steps: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for words in sequences:
            last = 0
            for word in words:
                last = self._add(last, word)
        # Which items hold the passage of n words that ends in a state.
        self.items: dict[tuple[int, int], set[str | None]] = defaultdict(set)
        for (name, _), words in zip(items, sequences, strict=True):
            size = min(window, len(words))
            state = 0
            for n, word in enumerate(words, 1):
                state = self.steps[state][word]
                if n >= size:
                    self.items[self.suffix(state, size), size].add(name)
        self.items = dict(self.items)
        self.sizes = sorted({size for _, size in self.items})
        same = found.text_of[:-1] == found.text_of[1:]
        self.pairs = np.unique(_pairs(found.hashes)[same]) if len(same) else np.zeros(0, np.uint64)
        self.words = np.unique(found.hashes)

    def _add(self, last: int, word: int) -> int:
        known = self.steps[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        at = last
        while at >= 0 and word not in self.steps[at]:
            self.steps[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.steps[at][word]
            fits = self.length[target] == self.length[at] + 1
            self.link[new] = target if fits else self._split(at, word, target)
        return new

    def _state(self, steps: dict[int, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.steps) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the shorter passages of ``target`` a state of their own."""
        short = self._state(dict(self.steps[target]), self.link[target], self.length[at] + 1)
        self.link[target] = short
        while at >= 0 and self.steps[at].get(word) == target:
            self.steps[at][word] = short
            at = self.link[at]
        return short

    def suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a passage that ends in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def walk(self, words: list[int]) -> Iterator[tuple[int, int, set[str | None]]]:
        """Passages in ``words``: first word, word after the last, and their items."""
        state = matched = 0
        for n, word in enumerate(words, 1):
            while state and word not in self.steps[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                matched += 1
            for size in self.sizes:
                if size > matched:
                    break
                if items := self.items.get((self.suffix(state, size), size)):
                    yield n - size, n, items

    def search(self, found: ta.Words) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text with passages: its number, their joined word spans, and the items."""
        n = len(found.hashes)
        if not n or not self.sizes:
            return
        text_of = found.text_of
        joined = np.zeros(n + 1, bool)  # whether a word goes on from the one before
        joined[1:n] = _known(_pairs(found.hashes), self.pairs) & (text_of[1:] == text_of[:-1])
        starts, ends = np.flatnonzero(~joined[:-1]), np.flatnonzero(~joined[1:]) + 1
        likely = ends - starts >= self.sizes[0]
        if self.sizes[0] == 1:
            likely &= (ends - starts > 1) | _known(found.hashes[starts], self.words)
        hits: dict[int, tuple[list[tuple[int, int]], set[str]]] = {}
        for a, b in zip(starts[likely].tolist(), ends[likely].tolist(), strict=True):
            for start, end, items in self.walk(found.hashes[a:b].tolist()):
                spans, names = hits.setdefault(int(text_of[a]), ([], set()))
                names |= items - {None}
                start, end = a + start, a + end
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        for text, (spans, names) in sorted(hits.items()):
            yield text, spans, names


def _number_of_blocks(benchmark: DataFrame, block_chars: int) -> int:
    return (benchmark.agg(F.sum(F.length(F.col("text").cast("string")))).first()[0] or 0) // block_chars + 1


def _blocks(benchmark: DataFrame, window: int, n: int) -> Iterator[PassageAutomaton]:
    """Automata over the items in ``n`` blocks, so that neither the driver nor a
    task ever holds a large benchmark at once."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).distinct().collect()
        yield PassageAutomaton([(r.item_id, r.text) for r in rows], window)


def _searched(texts: DataFrame, automaton: PassageAutomaton) -> DataFrame:
    """Per row of ``texts`` (doc_id, text): its number of words, passages and their items."""
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text"):
                found = ta.words(*ta.buffers(part.column("text")), _WORD_BYTES)
                spans, items = [[] for _ in range(part.num_rows)], [[] for _ in range(part.num_rows)]
                for k, where, names in automaton.search(found):
                    spans[k] = [{"start": a - found.first[k], "end": b - found.first[k]} for a, b in where]
                    items[k] = sorted(names)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found.counts), pa.array(spans, spans_type),
                     pa.array(items, pa.list_(pa.string()))],
                    ["doc_id", "n_words", "spans", "items"],
                )

    return texts.mapInArrow(
        search, f"doc_id {dict(texts.dtypes)['doc_id']}, n_words long, spans array<struct<start: long, end: long>>, items array<string>")


def _passages(texts: DataFrame, benchmark: DataFrame, window: int, n: int) -> DataFrame:
    """The passages of all blocks in each of ``texts`` that has any.

    Here ``doc_id`` is a digest of the text: equal texts have equal passages.
    """
    found = [
        saved(_searched(texts, x).where("size(spans) > 0").groupBy("doc_id").agg(
            *(F.first(c).alias(c) for c in ("n_words", "spans", "items"))), "block_passages")
        for x in _blocks(benchmark, window, n)
    ]
    return saved(reduce(DataFrame.union, found).groupBy("doc_id").agg(
        F.first("n_words").alias("n_words"),
        F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).withColumn("spans", F.expr("""
        aggregate(spans, cast(array() as array<struct<start: bigint, end: bigint>>), (done, x) ->
          if(size(done) > 0 and element_at(done, -1).end >= x.start,
             concat(slice(done, 1, size(done) - 1), array(named_struct(
               'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, x.end)))),
             concat(done, array(x))))""")), "passages")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, the word ``spans`` [start, end)
    that stand in benchmark items, and those ``items``' ids in order.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased.  Null and wordless texts, of documents or items, match nothing.
    An item without an id contaminates but is not listed.  A benchmark of more
    than ``block_chars`` characters is searched block by block, with the same
    result.  Other columns are not read.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    n = _number_of_blocks(benchmark, block_chars)
    if n == 1:
        return _searched(texts, next(_blocks(benchmark, window, n)))
    digest = F.sha2("text", 256)
    found = _passages(texts.select(digest.alias("doc_id"), "text"), benchmark, window, n)
    counted = _searched(texts.select(F.struct("doc_id", digest.alias("digest")).alias("doc_id"), "text"), PassageAutomaton([], window))
    return counted.select("doc_id.*", "n_words", F.col("spans").alias("none"), F.col("items").alias("no_items")).join(
        found.select(F.col("doc_id").alias("digest"), "spans", "items"), "digest", "left").select(
        "doc_id", "n_words", F.coalesce("spans", "none").alias("spans"), F.coalesce("items", "no_items").alias("items"))


def _cut(data: np.ndarray, start: int, end: int, found: ta.Words, spans: list[tuple[int, int]]) -> str:
    """The text in ``data[start:end]`` without the words of ``spans``."""
    cuts = [start, *(x for a, b in spans for x in (found.starts[a], found.ends[b - 1])), end]
    return b"".join(data[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2], strict=True)).decode()


def _without_passages_of_blocks(docs: DataFrame, benchmark: DataFrame, window: int, max_coverage: float, n: int) -> DataFrame:
    """Cut the passages of all blocks at once, until no block finds one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text"):
                data, bounds = ta.buffers(part.column("text"))
                found = ta.words(data, bounds, _WORD_BYTES)
                texts = []
                for k, (spans, size) in enumerate(zip(part.column("spans").to_pylist(), part.column("size").to_pylist(), strict=True)):
                    where = [(x["start"] + found.first[k], x["end"] + found.first[k]) for x in spans]
                    covered = sum(b - a for a, b in where)
                    texts.append(None if covered > max_coverage * size else _cut(data, bounds[k], bounds[k + 1], found, where))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(texts, pa.string()), part.column("size")], ["doc_id", "text", "size"])

    text = F.col("text").cast("string")
    todo = docs.select(F.sha2(text, 256).alias("doc_id"), text.alias("text"), F.lit(None).cast("long").alias("size"))
    rounds = []
    while not (found := _passages(todo.select("doc_id", "text"), benchmark, window, n)).isEmpty():
        rows = todo.join(found, "doc_id").select("doc_id", "text", "spans", F.coalesce("size", "n_words").alias("size"))
        changed = saved(rows.dropDuplicates(["doc_id"]).mapInArrow(cut, "doc_id string, text string, size long"), "cut_texts")
        rounds.append(changed.withColumn("round", F.lit(len(rounds))))
        todo = changed.where("text is not null")
    if not rounds:
        return docs
    last = reduce(DataFrame.union, rounds).groupBy("doc_id").agg(F.max_by(F.struct("text"), "round").alias("last"))
    joined = docs.select(F.struct("*").alias("row"), F.sha2(text, 256).alias("doc_id")).join(last, "doc_id", "left")
    columns = {x: F.col("row").getField(x) for x in docs.columns}
    columns["text"] = F.when(F.col("last").isNull(), columns["text"]).otherwise(F.col("last.text").cast(docs.schema["text"].dataType))
    return joined.where("last is null or last.text is not null").select(*(x.alias(name) for name, x in columns.items()))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                           max_coverage: float = MAX_COVERAGE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``.

    A document of which passages cover more than ``max_coverage`` of the words
    is dropped.  What stays holds no passage of ``window`` words of any item,
    and no whole shorter item.  Other columns pass unchanged; documents
    without passages, and null texts, stay as they are.
    """

    def cleaner(automaton: PassageAutomaton):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in ta.slices(batch, "text"):
                    column = part.column("text")
                    changed: dict[int, str | None] = {}
                    todo = np.arange(part.num_rows)
                    sizes = None
                    while len(todo):  # a cut can bring together a new passage
                        texts = pa.array([changed[k] for k in todo]) if changed else column
                        data, bounds = ta.buffers(texts)
                        found = ta.words(data, bounds, _WORD_BYTES)
                        sizes = found.counts if sizes is None else sizes
                        again = []
                        for i, spans, _ in automaton.search(found):
                            k = int(todo[i])
                            covered = sum(b - a for a, b in spans)
                            changed[k] = None if covered > max_coverage * sizes[k] else _cut(data, bounds[i], bounds[i + 1], found, spans)
                            if changed[k] is not None:
                                again.append(k)
                        todo = np.array(again, np.int64)
                    if changed:
                        texts = column.to_pylist()
                        for k, text in changed.items():
                            texts[k] = text
                        part = part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, column.type))
                        part = part.filter(pa.array([changed.get(k, "") is not None for k in range(part.num_rows)]))
                    yield part

        return clean

    n = _number_of_blocks(benchmark, block_chars)
    if n > 1:
        return _without_passages_of_blocks(docs, benchmark, window, max_coverage, n)
    return docs.mapInArrow(cleaner(next(_blocks(benchmark, window, n))), docs.schema)
