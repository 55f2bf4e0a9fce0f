"""Words of many texts at once, as numpy arrays over Arrow string buffers.

A column batch of texts is one run of UTF-8 bytes.  A byte table says which
bytes separate words and how the others are folded (here: A-Z to a-z), and
every word gets a 64-bit hash of its folded bytes.  All steps are array
operations, so no Python object is made per word, and texts of any length
are read whole in windows of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 1 << 18
BATCH_BYTES = 2 << 20
TEXT_BITS = 13
BATCH_TEXTS = 1 << TEXT_BITS

_BASE = 0x9E3779B97F4A7C55  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, WINDOW + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), WINDOW + 1)


def byte_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """The folded byte for each byte value; 0 for bytes that separate words."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    # A zero byte that belongs to words is folded to 0xFF, which UTF-8 never uses.
    table[0] = 0xFF
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def alphanumeric_table() -> np.ndarray:
    """Words of a-z, 0-9 and all non-ASCII characters, after lower-casing A-Z."""
    table = byte_table(bytes(x for x in NOT_ALPHANUMERIC if not 65 <= x <= 90))
    return table


@dataclass
class Words:
    """Words of a run of texts; ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, or one row.

    No run has more than ``BATCH_TEXTS`` rows.
    """
    _, bounds = buffers(batch.column(text))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        to = min(to, at + BATCH_TEXTS)
        yield batch.slice(at, to - at)
        at = to


def words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray, prefix: int | None = None) -> Words:
    """Find and hash the words of texts that lie one after another in ``data``.

    With ``prefix``, a word's hash covers its first ``prefix`` bytes only.
    """
    hashes, starts, ends = [], [], []
    begins = bounds[:-1][np.diff(bounds) > 0]
    at, size = 0, len(data)
    while at < size:
        to = min(at + WINDOW, size)
        while True:
            part = table[data[at:to]]
            if to == size:
                break
            # End the window where no word can go on: after a separator or before a text.
            gap = np.flatnonzero(part == 0)
            text = begins[np.searchsorted(begins, to, "right") - 1] - at
            cut = max(int(gap[-1]) + 1 if len(gap) else 0, int(text))
            if cut > 0:
                part, to = part[:cut], at + cut
                break
            to = min(at + 2 * (to - at), size)
        inside = part != 0
        edge = np.zeros(len(part) + 1, bool)
        edge[begins[np.searchsorted(begins, at) : np.searchsorted(begins, to)] - at] = True
        before = np.concatenate(([False], inside))
        after = np.concatenate((inside, [False]))
        start = np.flatnonzero(after & (~before | edge))
        end = np.flatnonzero(before & (~after | edge))
        n = len(part)
        up, down = (_UP, _DOWN) if n <= WINDOW else (_powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[:n], out=sums[1:])
        stop = end if prefix is None else np.minimum(end, start + prefix)
        hashes.append(mix((sums[stop] - sums[start]) * down[start]))
        starts.append(start + at)
        ends.append(end + at)
        at = to
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(
        np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
        starts,
        np.concatenate(ends) if ends else np.zeros(0, np.int64),
        np.searchsorted(starts, bounds),
    )


def runs_of(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words inside a text, and each run's text.

    A text with fewer words, but not none, is one run.
    """
    counts = found.counts
    n = len(found.hashes)
    total = np.zeros(n, np.uint64)
    position = np.arange(n) - np.repeat(found.first[:-1], counts)
    left = np.repeat(counts, counts) - position  # words from here to the end of the text
    factor = 1
    for k in range(length):
        factor = factor * 0xD6E8FEB86659FD93 & _MASK
        reach = n - k
        if reach <= 0:
            break
        total[:reach] += np.where(left[:reach] > k, found.hashes[k:], np.uint64(0)) * np.uint64(factor)
    keep = (left >= length) | (position == 0)
    return mix(total[keep]), found.text_of[keep]


def distinct_in_text(values: np.ndarray, text_of: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, in order; and where each text begins.

    The text's number takes the upper ``TEXT_BITS`` bits of the sort key, so the
    upper 51 bits of a hash tell two values of one text apart.  Texts with the
    same values get the same result in any batch.
    """
    keys = (text_of.astype(np.uint64) << np.uint64(64 - TEXT_BITS)) | (values >> np.uint64(TEXT_BITS))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    owner = keys >> np.uint64(64 - TEXT_BITS)
    return keys << np.uint64(TEXT_BITS), np.searchsorted(owner, np.arange(n_texts + 1, dtype=np.uint64))
