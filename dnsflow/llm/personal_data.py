"""Find and mask personal data.

Four kinds with a format that can be checked (e-mail and IP addresses, payment
cards, international phone numbers) are always found.  Beyond them, generous
patterns propose overlapping spans: named secrets, codes that mix letters and
digits, and long numbers.  Boosted trees over a proposal's format and context
learn which of them look like the sure ones: proposals that overlap a checked
span or a named secret count as personal, others do not.  The score from which
a proposal is accepted is set on held-out documents, for ``MIN_PRECISION``.

Features have few values, so all proposals of a corpus reduce to a small table
of counts, and the trees' verdict to a list of accepted feature codes.  Texts
are handled by Spark's own functions only, each within its row.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsflow.llm.tables import saved

# A match starts where the last one ended or where a run of its characters begins.
# Possessive repeats keep the matcher from trying the rest of a failed run again.
CHECKED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "secret": r"(?i)(?<![a-z0-9])(?:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?[^\s\"']{6,}+[\"']?",
    "code": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12,}+",
    "number": r"(?<![A-Za-z0-9])[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
}
CONTEXT_CHARS = 24
CUES = r"(?i)(phone|call|tel|fax|mobile|card|account|iban|passport|ssn|id|user|login|password|secret|token|key)"
MIN_PRECISION = 0.9
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_SPAN = "array<struct<kind: string, start: int, end: int, value: string, before: string>>"
_PLAIN = "array<struct<kind: string, start: int, end: int>>"
# Long texts hold many spans.  Steps over all spans of a text go by blocks of so many,
# so that their time does not grow with the square of the number of spans.
_BLOCK = 64
_LENGTHS = (10, 13, 17, 25)
_VALUES = (range(3), range(4), range(len(_LENGTHS) + 1), range(2), range(2))


def _with(value: Column, body) -> Column:
    """``body`` over ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``_BLOCK`` items; none for an empty array."""
    numbers = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / _BLOCK).cast("int"))
    return F.transform(F.when(F.size(items) > 0, numbers).otherwise(F.array().cast("array<int>")),
                       lambda k: F.slice(items, k * _BLOCK + 1, _BLOCK))


def _before_each(first: int, items: Column, step) -> Column:
    """For each of ``items``, what ``step`` made of ``first`` and all items before it; and at last of all."""
    return F.aggregate(items, F.array(F.lit(first)), lambda done, x: F.concat(done, F.array(step(F.element_at(done, -1), x))))


def _located(text: Column, kind: str, pattern: str) -> Column:
    """All matches from the left, without overlaps, with their places in code points.

    ``before`` is the text before a match, from the match before it on and of
    at most ``CONTEXT_CHARS`` characters.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = _with(F.split(text, pattern, -1), lambda gaps: F.transform(matches, lambda x, i: F.struct(
        F.length(F.get(gaps, i)).alias("gap"), F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)).alias("before"), x.alias("value"))))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        piece["value"].alias("value"), piece["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def placed(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda block: F.aggregate(
            block, F.lit(0), lambda n, x: n + x["gap"] + F.length(x["value"])))
        return _with(_before_each(0, sizes, lambda at, n: at + n), lambda starts: F.transform(blocks, lambda block, k: F.aggregate(
            block, F.struct(F.get(starts, k).alias("at"), F.array().cast(_SPAN).alias("spans")), step, lambda x: x["spans"])))

    return F.flatten(_with(_with(pieces, _blocks), placed))


def _n_digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right counts double."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    doubled = _with(digits, lambda d: F.transform(
        F.sequence(F.lit(1), F.length(d)),
        lambda i: F.substring(d, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)))
    return F.aggregate(doubled, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


_PASSES = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.rlike(value, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    "card": lambda value: F.when(_n_digits(value) <= 19, _luhn(value)).otherwise(False),
    "phone": lambda value: _n_digits(value).between(9, 15),
}


def _passing(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda x: _PASSES[kind](x["value"]))


def _plain(spans: Column) -> Column:
    return F.transform(spans, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))


def _ranges(spans: Column) -> Column:
    """Spans in blocks, each with the stretch of text that it reaches over."""
    return F.transform(_blocks(spans), lambda block: F.struct(
        F.array_min(F.transform(block, lambda x: x["start"])).alias("start"),
        F.array_max(F.transform(block, lambda x: x["end"])).alias("end"), block.alias("spans")))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _meets(span: Column, ranges: Column, counts=lambda other: F.lit(True)) -> Column:
    """Whether ``span`` overlaps one of the spans in ``ranges`` that ``counts``."""
    return F.exists(ranges, lambda block: _overlap(span, block) & F.exists(
        block["spans"], lambda other: _overlap(span, other) & counts(other)))


def _code(proposal: Column) -> Column:
    """A proposal's features as one number: pattern, share of digits, length, separators, cue before it."""
    value = proposal["value"]
    plain = F.length(F.regexp_replace(value, "[^A-Za-z0-9]", ""))
    share = _n_digits(value) / F.greatest(plain, F.lit(1))
    features = [
        F.array_position(F.array(*map(F.lit, PROPOSED)), proposal["kind"]).cast("int") - 1,
        F.when(share < 0.25, 0).when(share < 0.6, 1).when(share < 1, 2).otherwise(3),
        sum(F.when(plain >= n, 1).otherwise(0) for n in _LENGTHS),
        F.when(plain < F.length(value), 1).otherwise(0),
        F.when(F.rlike(proposal["before"], F.lit(CUES)), 1).otherwise(0),
    ]
    code = F.lit(0)
    for feature, values in zip(features, _VALUES, strict=True):
        code = code * len(values) + feature
    return code


def with_proposals(docs: DataFrame, text: Column) -> DataFrame:
    """Add ``_sure``, the checked spans, and ``_proposed`` spans with feature ``code`` and ``personal``."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    none = F.array().cast(_SPAN)
    digits = F.rlike(text, F.lit("[0-9]"))
    worth = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")), "secret": F.rlike(text, F.lit("[=:]"))}
    found = {
        kind: F.when(worth.get(kind, digits), _located(text, kind, pattern)).otherwise(none)
        for kind, pattern in (CHECKED | PROPOSED).items()
    }
    sure = F.concat(*(_plain(_passing(found[kind], kind)) for kind in CHECKED))
    docs = docs.withColumns({"_sure": sure, "_proposed": F.concat(*(found[kind] for kind in PROPOSED))})
    known = F.concat("_sure", _plain(F.filter("_proposed", lambda x: x["kind"] == "secret")))
    proposals = _with(_with(known, _ranges), lambda ranges: F.transform("_proposed", lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
        _code(x).alias("code"), _meets(x, ranges).alias("personal"))))
    return docs.withColumn("_proposed", F.when(F.size("_proposed") > 0, proposals).otherwise(
        F.array().cast("array<struct<kind: string, start: int, end: int, code: int, personal: boolean>>")))


def boost(counts: dict[tuple[int, ...], tuple[int, int]], rounds: int = 40, rate: float = 0.3) -> dict[tuple[int, ...], float]:
    """Log-odds of every feature combination, by gradient-boosted trees of two splits' depth.

    ``counts`` has, for combinations seen, all proposals and personal ones.
    """
    every = list(product(*_VALUES))
    scores = dict.fromkeys(every, 0.0)
    splits = [(k, cut) for k, values in enumerate(_VALUES) for cut in values[:-1]]

    def leaf(rows: list[tuple[int, ...]]) -> tuple[float, float]:
        slope = sum(slopes[x][0] for x in rows)
        curve = sum(slopes[x][1] for x in rows) + 1.0
        return slope * slope / curve, slope / curve

    def grow(seen: list[tuple[int, ...]], depth: int):
        gain, value = leaf(seen)
        best = None
        for k, cut in splits if depth else ():
            low, high = [x for x in seen if x[k] <= cut], [x for x in seen if x[k] > cut]
            more = leaf(low)[0] + leaf(high)[0] - gain
            if low and high and more > 1e-6 and (best is None or more > best[0]):
                best = more, k, cut, low, high
        if best is None:
            return lambda x: value
        _, k, cut, low, high = best
        left, right = grow(low, depth - 1), grow(high, depth - 1)
        return lambda x: left(x) if x[k] <= cut else right(x)

    for _ in range(rounds):
        slopes = {}
        for x, (n, n_personal) in counts.items():
            chance = 1 / (1 + math.exp(-scores[x]))
            slopes[x] = n_personal - n * chance, n * chance * (1 - chance)
        tree = grow(list(counts), 2)
        for x in every:
            scores[x] = max(-20.0, min(20.0, scores[x] + rate * tree(x)))
    return scores


def accepted_codes(proposals: DataFrame) -> list[int]:
    """Learn which feature codes to accept from a table with ``doc_id`` and ``_proposed``."""
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    rows = (
        proposals.where(F.size("_proposed") > 0).select(held_out.alias("held_out"), F.explode("_proposed").alias("x"))
        .groupBy("held_out", "x.code").agg(F.count("*").alias("n"), F.count_if("x.personal").alias("n_personal")).collect()
    )
    codes = list(product(*_VALUES))
    parts = {side: {codes[r.code]: (r.n, r.n_personal) for r in rows if r.held_out == side} for side in (False, True)}
    if not parts[False]:
        return []
    scores = boost(parts[False])
    limit, n, n_personal = math.inf, 0, 0
    for score in sorted({scores[x] for x in parts[True]}, reverse=True):
        for x, (more, personal) in parts[True].items():
            if scores[x] == score:
                n, n_personal = n + more, n_personal + personal
        if score > 0 and n_personal >= MIN_PRECISION * n:
            limit = score
    return [k for k, x in enumerate(codes) if scores[x] >= limit]


def _chosen(accepted: list[int]) -> Column:
    """Checked spans, then accepted proposals that overlap neither these nor one of an earlier pattern."""
    if not accepted:
        return F.col("_sure")
    order = F.array(*map(F.lit, PROPOSED))
    good = _plain(F.filter("_proposed", lambda x: x["code"].isin(accepted)))
    free = _with(_with(F.col("_sure"), _ranges), lambda sure: F.filter(good, lambda x: ~_meets(x, sure)))
    more = _with(_with(good, _ranges), lambda ranges: F.filter(free, lambda x: ~_meets(
        x, ranges, lambda y: F.array_position(order, y["kind"]) < F.array_position(order, x["kind"]))))
    return F.concat("_sure", F.when(F.size("_proposed") > 0, more).otherwise(F.array().cast(_PLAIN)))


def personal_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the ``checked`` spans, and all ``spans``.

    A span has its ``kind``, ``start`` and ``end`` in code points, end exclusive.
    Spans are in order of kind, then of place.  Null and empty texts have none.
    Repeated rows come back as often as they came.  Other columns are not read.
    """
    rows = with_proposals(docs.select("doc_id", F.col("text").cast("string").alias("text")), F.col("text"))
    rows = saved(rows.select("doc_id", "_sure", "_proposed"), "proposals")
    return rows.select("doc_id", _chosen([]).alias("checked"), _chosen(accepted_codes(rows)).alias("spans"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in ``<email>``.

    Other columns pass unchanged; so do null texts and texts without such data.
    """
    # Columns of the caller that are named like those added here step aside.
    own = {c: f"{c} of the caller" for c in docs.columns if c in ("_sure", "_proposed", "_spans")}
    docs = docs.withColumnsRenamed(own)
    accepted = accepted_codes(with_proposals(docs.select("doc_id", "text"), F.col("text")).select("doc_id", "_proposed"))
    rows = with_proposals(docs, F.col("text")).withColumn("_spans", _chosen(accepted))
    ordered = F.sort_array(F.transform("_spans", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))

    def masked_block(block: Column, first: Column, last: Column) -> Column:
        """The text from ``first`` to ``last`` with the spans of ``block`` masked."""
        def step(done: Column, span: Column) -> Column:
            # Where checked spans overlap, the later one masks what the earlier left over.
            start = F.greatest(span["start"], done["at"])
            piece = F.concat(F.substring(done["text"], done["at"] - first + 1, start - done["at"]), F.lit("<"), span["kind"], F.lit(">"))
            more = F.when(span["end"] > done["at"], F.array(piece)).otherwise(F.array().cast("array<string>"))
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text"), F.concat(done["parts"], more).alias("parts"))

        start = F.struct(first.alias("at"), F.substring("text", first + 1, last - first).alias("text"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(block, start, step, lambda x: F.array_join(x["parts"], ""))

    def masked_text(blocks: Column) -> Column:
        ends = F.transform(blocks, lambda block: F.array_max(F.transform(block, lambda x: x["end"])))
        return _with(_before_each(0, ends, lambda at, end: F.greatest(at, end)), lambda at: F.concat(
            F.array_join(F.transform(blocks, lambda block, k: masked_block(block, F.get(at, k), F.get(at, k + 1))), ""),
            F.substring("text", F.element_at(at, -1) + 1, F.length("text"))))

    masked = _with(_with(ordered, _blocks), masked_text)
    rows = rows.withColumn("text", F.when(F.size("_spans") > 0, masked).otherwise(F.col("text"))).select(docs.columns)
    return rows.withColumnsRenamed({aside: c for c, aside in own.items()})
