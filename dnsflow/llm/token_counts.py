"""Exact token counts of a byte-pair vocabulary, merged as ragged arrays.

The vocabulary is a ``.model`` file whose pieces carry merge scores.  A text
gets one leading space, spaces become the word mark, and no piece joins a
character to a space that follows it, so a text is cut before every run of
spaces into pre-tokens.  The distinct pre-tokens of a batch lie one after
another in flat arrays of symbols.  In each round every pre-token applies the
best-ranked pair it holds, all at once, until none has a pair left; what
remains are its tokens.  A character outside the vocabulary counts its UTF-8
bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsflow.llm import text_arrays as ta

MARK = "▁"
_NONE = np.int32(2**31 - 1)
_WORD_BYTES = ta.byte_table(b" ", lower=False)


@dataclass
class Merges:
    """Pairs of symbols that join, their ranks, and what characters start as."""

    keys: np.ndarray  # left * width + right, ascending
    rank: np.ndarray
    joined: np.ndarray
    width: int
    tied: np.ndarray  # by rank: whether several pieces share it
    symbols: np.ndarray  # by code point: the symbol, or -1 for a character that no piece holds
    known: np.ndarray  # by symbol: whether it is a piece
    space_run: int  # so many more spaces in a long run are one more token; 0: not so


def read_merges(model_path: str) -> Merges:
    """Read the pieces of a byte-pair ``.model`` file without text normalisation."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = {model.id_to_piece(i): model.get_score(i) for i in plain}
    sample = "A  ﬁ ①\t."
    if model.normalize(sample) != MARK + sample.replace(" ", MARK):
        raise ValueError("vocabularies that normalise texts are not supported")
    symbol = {piece: k for k, piece in enumerate(pieces)}
    for char in sorted({c for piece in pieces for c in piece} - set(symbol)):
        symbol[char] = len(symbol)
    scores = sorted(set(pieces.values()), reverse=True)
    rank_of = {score: k for k, score in enumerate(scores)}
    tied = np.zeros(len(scores), np.int32)
    rows = []
    for piece, score in pieces.items():
        if MARK in piece.lstrip(MARK):
            raise ValueError("vocabularies with pieces that span words are not supported")
        if len(piece) > 1:
            tied[rank_of[score]] += 1
        for cut in range(1, len(piece)):
            if piece[:cut] in symbol and piece[cut:] in symbol:
                rows.append((symbol[piece[:cut]] * len(symbol) + symbol[piece[cut:]], rank_of[score], symbol[piece]))
    rows.sort()
    keys, rank, joined = (np.array(x, np.int64) for x in zip(*rows, strict=True))
    # A later merge never outranks the one that made its parts; then equal pairs join in any order.
    ranks = np.zeros(len(symbol), np.int64)
    for piece, score in pieces.items():
        ranks[symbol[piece]] = rank_of[score] if len(piece) > 1 else -1
    early = rank < np.maximum(ranks[keys // len(symbol)], ranks[keys % len(symbol)])
    tied[np.unique(np.maximum(ranks[keys // len(symbol)], ranks[keys % len(symbol)])[early])] = 2
    chars = np.full(0x110000, -1, np.int32)
    for text, k in symbol.items():
        if len(text) == 1:
            chars[ord(text)] = k
    merges = Merges(keys, rank.astype(np.int32), joined.astype(np.int32), len(symbol), tied > 1, chars,
                    np.arange(len(symbol)) < len(pieces), 0)
    run = max(len(piece) for piece in pieces if not piece.strip(MARK))
    spans = np.arange(1, 4 * run + 1)
    sizes = merged_sizes(merges, np.full(int(spans.sum()), ord(MARK)), np.repeat(spans - 1, spans), len(spans))
    if (sizes[2 * run :] == sizes[run:-run] + 1).all():
        merges.space_run = run
    return merges


def _rank(merges: Merges, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank and result of each pair; rank ``_NONE`` where it does not join."""
    keys = left.astype(np.int64) * merges.width + right
    at = np.minimum(np.searchsorted(merges.keys, keys), len(merges.keys) - 1)
    hit = (merges.keys[at] == keys) & (left >= 0) & (right >= 0)
    return np.where(hit, merges.rank[at], _NONE), merges.joined[at]


def merged_sizes(merges: Merges, points: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Tokens of each of ``n`` pre-tokens, given their code points in order and whose each is."""
    symbol = merges.symbols[points]
    piece = (symbol >= 0) & merges.known[symbol]
    width = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
    # Every symbol counts 1, but a lone character outside the vocabulary its bytes.
    cost = np.where(piece, 1, width).astype(np.int64)
    sizes = np.zeros(n, np.int64)
    last = np.append(owner[1:] != owner[:-1], True)
    rank, joined = _rank(merges, symbol, np.append(symbol[1:], np.int32(-1)))
    rank[last] = _NONE
    while len(owner):
        begins = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        lengths = np.diff(np.append(begins, len(owner)))
        best = np.minimum.reduceat(rank, begins)
        done = best == _NONE
        if done.any():
            sizes[owner[begins[done]]] = np.add.reduceat(cost, begins)[done]
            stay = np.repeat(~done, lengths)
            owner, symbol, cost, rank, joined = (x[stay] for x in (owner, symbol, cost, rank, joined))
            best, lengths = best[~done], lengths[~done]
            if not len(owner):
                break
        chosen = rank == np.repeat(best, lengths)
        at = np.flatnonzero(chosen)
        first_of_owner = np.concatenate(([True], owner[at[1:]] != owner[at[:-1]]))
        # Of overlapping equal pairs every other one joins, from the left; of tied ranks only the first.
        new_run = np.concatenate(([True], at[1:] != at[:-1] + 1))
        run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
        even = (np.arange(len(at)) - run_start) % 2 == 0
        at = at[np.where(merges.tied[rank[at]], first_of_owner, even)]
        symbol[at] = joined[at]
        cost[at] = 1
        gone = np.zeros(len(owner), bool)
        gone[at + 1] = True
        changed = np.zeros(len(owner), bool)
        changed[at] = True
        changed[np.maximum(at - 1, 0)] = True
        before_gap = at[(at >= 2)]
        changed[before_gap[gone[before_gap - 1]] - 2] = True
        keep = ~gone
        owner, symbol, cost, rank, joined, changed = (x[keep] for x in (owner, symbol, cost, rank, joined, changed))
        redo = np.flatnonzero(changed)
        right = np.minimum(redo + 1, len(owner) - 1)
        rank[redo], joined[redo] = _rank(merges, symbol[redo], symbol[right])
        rank[redo[(right == redo) | (owner[right] != owner[redo])]] = _NONE
    return sizes


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of many spans, one after another."""
    step = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return data[np.repeat(starts, lengths) + step]


def count_tokens(merges: Merges, column: pa.Array) -> np.ndarray:
    """Tokens of each text."""
    data, bounds = ta.buffers(pc.replace_substring(column, MARK, " "))
    found = ta.words(data, bounds, _WORD_BYTES)
    # A word belongs with the spaces before it; a text begins with one more space.
    first, n_words = found.first, found.counts
    previous = np.concatenate(([0], found.ends[:-1])) if len(found.ends) else found.ends
    text_start = np.repeat(bounds[:-1], n_words)
    spaces = found.starts - np.maximum(previous, text_start) + (previous <= text_start)
    opening = first[:-1][n_words > 0]
    spaces[opening] = found.starts[opening] - bounds[:-1][n_words > 0] + 1
    # Spaces after the last word, or of a text without words, stand alone.
    stop = bounds[:-1].copy()
    stop[n_words > 0] = found.ends[first[1:][n_words > 0] - 1]
    tail = bounds[1:] - stop + ((n_words == 0) & (np.diff(bounds) > 0))
    has_tail = np.flatnonzero(tail)
    spaces = np.concatenate((spaces, tail[has_tail]))
    starts = np.concatenate((found.starts, np.zeros(len(has_tail), np.int64)))
    lengths = np.concatenate((found.ends - found.starts, np.zeros(len(has_tail), np.int64)))
    text_of = np.concatenate((found.text_of, has_tail))
    extra = np.zeros(len(spaces), np.int64)
    if merges.space_run > 1:
        # Long runs of spaces fill whole space pieces from the left.
        extra = np.maximum(0, spaces // merges.space_run - 2)
        spaces = spaces - extra * merges.space_run
    hashes = np.concatenate((found.hashes, np.zeros(len(has_tail), np.uint64)))
    key = ta.mix(hashes + spaces.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, one, which = np.unique(key, return_index=True, return_inverse=True)
    letters = _gather(data, starts[one], lengths[one])
    points = np.frombuffer(letters.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.int64)
    leads = np.concatenate(([0], np.cumsum((letters & 0xC0) != 0x80)))
    ends = np.cumsum(lengths[one])
    n_points = leads[ends] - leads[ends - lengths[one]]
    owner = np.repeat(np.arange(len(one)), spaces[one] + n_points)
    # Each pre-token is its spaces, then its characters.
    flat = np.full(len(owner), ord(MARK), np.int64)
    offset = np.cumsum(spaces[one] + n_points) - n_points
    flat[np.repeat(offset, n_points) + np.arange(len(points)) - np.repeat(np.cumsum(n_points) - n_points, n_points)] = points
    sizes = merged_sizes(merges, flat, owner, len(one))
    return np.bincount(text_of, sizes[which] + extra, minlength=len(column)).astype(np.int64)


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per row: ``doc_id``, UTF-8 bytes ``n_bytes``, ``n_tokens``, and whether that is ``over_limit``.

    No begin, end or other special token is added, and special strings inside
    a text are ordinary text.  A null text counts as empty: no bytes, no tokens.
    Repeated rows come back as often as they came.  Other columns are not read.
    """
    merges = read_merges(model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text"):
                tokens = count_tokens(merges, part.column("text"))
                n_bytes = np.diff(ta.buffers(part.column("text"))[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_bytes), pa.array(tokens), pa.array(tokens > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = dict(texts.dtypes)["doc_id"]
    return texts.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
