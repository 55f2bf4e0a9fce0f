"""Turn conversations into token sequences with a loss mask, without text tricks.

A turn becomes ``<|turn|>role<|text|>text<|end|>``.  Roles and texts are encoded
on their own, as ordinary text, and the three marks are reserved ids spliced
between them, so nothing a user writes can become a mark.  Control strings in
a text are also escaped, with one backslash more after their first character,
so that the decoded form cannot be misread either; ``unescaped`` undoes it.

Sequences stay in pieces, one per turn, because one conversation may hold more
turns than fit into a row.  Joined in order they are the conversation's tokens.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKS = (TURN, TEXT, END)
# Marks of other templates, which must not act as such in the decoded form.
OTHER_CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONGEST_SPACE = 10_000

_CONTROLS = "|".join(f"{re.escape(x[0])}(\\\\*){re.escape(x[1:])}" for x in (*MARKS, *OTHER_CONTROLS))
_ESCAPE = re.compile(_CONTROLS)
PIECE = "conv_id long, place struct<turn: long, role: string, text_hash: long>, input_ids array<int>, loss_mask array<boolean>"


def escaped(text: str) -> str:
    """``text`` with one backslash more after the first character of each control string."""
    return _ESCAPE.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return _ESCAPE.sub(lambda m: m[0] if m[0][1] != "\\" else m[0][0] + m[0][2:], text)


@dataclass(frozen=True)
class Vocabulary:
    """Byte-pair ranks as read from a rank file; the marks take the next free ids."""

    ranks: bytes
    split: str = SPLIT

    def encoding(self):
        return _encoding(self)


@lru_cache(maxsize=2)
def _encoding(vocabulary: Vocabulary):
    import tiktoken

    lines = (line.split() for line in vocabulary.ranks.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    first = max(ranks.values()) + 1
    return tiktoken.Encoding("conversations", pat_str=vocabulary.split, mergeable_ranks=ranks,
                             special_tokens={mark: first + k for k, mark in enumerate(MARKS)})


def read_vocabulary(rank_file: str) -> Vocabulary:
    """A vocabulary from a file of base64 tokens and their ranks."""
    with open(rank_file, "rb") as file:
        return Vocabulary(file.read())


def _encoded(encoding, text: str) -> list[int]:
    """Tokens of ``text``.  Very long white space, which the encoder can't take at once, is cut."""
    tokens, at = [], 0
    for run in re.finditer(rf"\s{{{LONGEST_SPACE},}}", text):
        for cut in range(run.start() + LONGEST_SPACE, run.end(), LONGEST_SPACE):
            tokens += encoding.encode_ordinary(text[at:cut])
            at = cut
    return tokens + encoding.encode_ordinary(text[at:])


def _assembled(roles: list[list[int]], texts: list[list[int]], learned: np.ndarray, marks: list[int]) -> tuple[np.ndarray, ...]:
    """Tokens of all turns in one array, the loss mask, and where each turn begins.

    Segment lengths give every segment's place by a prefix sum.  The mask adds 1
    where a learned text begins and takes 1 where it ends, and sums again.
    """
    turn, text, end = marks
    segments = [x for role, content in zip(roles, texts, strict=True) for x in ([turn], role, [text], content, [end])]
    first = np.concatenate(([0], np.cumsum([len(x) for x in segments])))
    ids = np.fromiter((x for segment in segments for x in segment), np.int32, first[-1])
    steps = np.zeros(first[-1] + 1, np.int32)
    np.add.at(steps, first[3:-1:5][learned], 1)
    np.add.at(steps, first[4::5][learned], -1)
    return ids, np.cumsum(steps)[:-1] > 0, first[::5]


def format_conversations(turns: DataFrame, vocabulary: Vocabulary, learned_role: str = "assistant") -> DataFrame:
    """Per row of ``turns``: its conversation, its ``place``, ``input_ids`` and ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Null roles and texts
    count as empty.  A conversation's rows are in order by ``place``: by turn,
    null first, and among equal turns by role and a hash of the text.  Repeated
    rows stay.  The mask covers the texts of ``learned_role``, marks excluded.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary.encoding()
        marks = [encoding.encode_single_token(x) for x in MARKS]
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                roles, texts = (part.column(x).to_pylist() for x in ("role", "text"))
                learned = np.array([x == learned_role for x in roles], bool)
                coded = [[_encoded(encoding, escaped(x)) for x in column] for column in (roles, texts)]
                ids, mask, first = _assembled(*coded, learned, marks)
                lists = [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(x)) for x in (ids, mask)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), part.column("place"), *lists], ["conv_id", "place", "input_ids", "loss_mask"])

    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("role", "text")))
    place = F.struct("turn", "role", F.xxhash64("text").alias("text_hash"))
    return rows.select("conv_id", place.alias("place"), "role", "text").mapInArrow(encode, PIECE)
