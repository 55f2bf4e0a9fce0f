"""Rows that once lost text, crashed a job or changed a caller's columns."""

from __future__ import annotations

import base64

from dnsflow.llm import chat_format as chat
from dnsflow.llm.near_duplicates import without_near_duplicates
from dnsflow.llm.personal_data import without_personal_data


def test_no_text_is_lost_where_ids_repeat(spark):
    a, b = (" ".join(f"{letter}{k}" for k in range(30)) for letter in "ab")
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (3, b), (4, a), (5, "c d"), (5, "c d")], "doc_id long, text string")
    left = [tuple(r) for r in without_near_duplicates(docs).collect()]
    assert {text for _, text in left} == {a, b, "c d"}
    assert sorted(k for k, _ in left) == [1, 2, 2, 5]


def test_very_long_white_space_is_formatted(spark):
    # A made-up vocabulary of single bytes and pairs of spaces.
    ranks = [bytes([k]) for k in range(256)] + [b"  "]
    vocabulary = chat.Vocabulary(b"\n".join(base64.b64encode(x) + b" %d" % k for k, x in enumerate(ranks)))
    text = "a" + " " * 10_000_000 + "\n\tb" + "\n" * 25_000 + " c"
    rows = spark.createDataFrame([(1, 0, "assistant", text)], "conv_id long, turn int, role string, text string")
    piece = chat.format_conversations(rows, vocabulary).first()
    learned = [x for x, counts in zip(piece.input_ids, piece.loss_mask) if counts]
    assert vocabulary.encoding().decode(learned) == text


def test_personal_data_leaves_other_columns_alone(spark):
    row = (1, "write to a@b.org now", "x", 2.5, True)
    docs = spark.createDataFrame([row], "doc_id long, text string, _sure string, _proposed double, _spans boolean")
    masked = without_personal_data(docs)
    assert masked.columns == docs.columns
    assert tuple(masked.first()) == (1, "write to <email> now", "x", 2.5, True)
