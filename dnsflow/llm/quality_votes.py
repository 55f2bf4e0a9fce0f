"""Keep or drop documents by rules that vote, weighed by how well they do.

Each rule looks at one statistic of a text and votes good or bad, or abstains.
Expectation-maximisation over all documents estimates, without labels, how
often each rule votes bad on good and on bad documents.  From these rates
every document gets the probability that it is good.  The rules look at every
kind of fault from several sides, so that their votes can be told right or
wrong by each other, and one bad vote alone does not drop a document.  Documents enter the estimate as counts of vote
patterns, of which there are at most 3 to the power of the number of rules.

Statistics use Spark's own functions only and stay within a document's row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsflow.llm.tables import saved

_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
PUNCTUATION = SYMBOLS + "!?.,:;-_=+~^@/()[]{}'\"\\`"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÜÉÈÀÑ"
# Words that running text in English, German, French and Spanish can hardly do without.
FUNCTION_WORDS = (
    "the", "of", "and", "to", "is", "in", "that",
    "der", "die", "das", "und", "ist", "nicht", "zu",
    "de", "la", "le", "et", "les", "des", "que",
    "el", "y", "los", "en", "un", "por", "se",
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_FROM = 0.25  # a document goes where the odds against it are more than three to one


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``value`` is over ``bad_over`` and good up to ``good_to``, else abstains."""

    name: str
    value: str
    good_to: float
    bad_over: float


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.02, 0.1),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", 0.05, 0.2),
    Rule("punctuation", "try_divide(n_punctuation, word_chars)", 0.1, 0.2),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.15, 0.4),
    # Short texts may well do without.
    Rule("function_words", "if(n_words < 100, null, 1 - n_function_words / n_words)", 0.9, 0.97),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.1, 0.3),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.3),
    # A text of n words is expected to have at least about the square root of n different ones.
    Rule("few_words", "try_divide(sqrt(n_words), n_distinct_words)", 0.4, 0.8),
    Rule("word_length", "abs(try_divide(word_chars, n_words) - 6)", 3.0, 6.0),
)
# Before any document is seen: how often a rule votes bad on good and on bad documents.
BAD_ON_GOOD, BAD_ON_BAD = 0.005, 0.3


def _removed(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id`` and counts over its whole text; all 0 for null.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    twice or more in the text.  Each window's hash carries its position in the
    low bits, so one sort of numbers brings equal windows together.  As this
    leaves fewer bits for the hash, windows found so are compared once more by
    their full hashes.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        (F.length("text") - _removed(F.col("text"), _SPACE)).cast("long").alias("word_chars"),
        _removed(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        _removed(F.col("text"), "!").cast("long").alias("n_exclamations"),
        _removed(F.col("text"), PUNCTUATION).cast("long").alias("n_punctuation"),
        _removed(F.col("text"), CAPITALS).cast("long").alias("n_capitals"),
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "").alias("lines"),
        F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda x: x != "").alias("words"),
    )
    rows = rows.withColumns({
        "n_words": F.size("words").cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_distinct_words": F.size(F.array_distinct("words")).cast("long"),
        "n_function_words": F.size(F.filter("words", lambda x: x.isin(*FUNCTION_WORDS))).cast("long"),
        "bits": F.length(F.bin(F.size("words").cast("long"))),
        "hashes": F.expr("""transform(slice(words, 1, greatest(size(words) - 2, 0)), (x, i) ->
            xxhash64(x, get(words, i + 1), get(words, i + 2)))"""),
    }).drop("words", "lines")
    rows = rows.withColumn("windows", F.expr("sort_array(transform(hashes, (x, i) -> shiftleft(x, bits) | i))"))
    rows = rows.withColumn("alike", F.expr("""sort_array(transform(
        filter(windows, (x, i) -> shiftright(x, bits) = shiftright(get(windows, i - 1), bits)
                               or shiftright(x, bits) = shiftright(get(windows, i + 1), bits)),
        x -> named_struct('hash', get(hashes, int(x & (shiftleft(1L, bits) - 1))), 'at', x & (shiftleft(1L, bits) - 1))))"""))
    rows = rows.withColumn("repeated", F.expr("""sort_array(transform(
        filter(alike, (x, i) -> x.hash = get(alike, i - 1).hash or x.hash = get(alike, i + 1).hash), x -> x.at))"""))
    # Each window adds the words up to the next one's start, three at most.
    covered = F.expr("""aggregate(repeated, named_struct('total', 0L, 'last', -3L), (a, x) ->
        named_struct('total', a.total + least(3L, x - a.last), 'last', x), a -> a.total)""")
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_exclamations", "n_punctuation", "n_capitals",
                       "n_lines", "n_dup_lines", "n_distinct_words", "n_function_words", covered.alias("n_repeat_words"))


def votes(rules: tuple[Rule, ...]) -> Column:
    """One character per rule: ``b``ad, ``g``ood or ``-`` for no vote."""
    marks = []
    for rule in rules:
        value = F.expr(rule.value)
        marks.append(F.when(value > rule.bad_over, "b").when(value <= rule.good_to, "g").otherwise("-"))
    return F.concat(*marks)


@dataclass
class VoteModel:
    """The share of good documents, and how often each rule votes bad on good and bad ones."""

    good: float
    bad_votes: list[tuple[float, float]]

    def chance(self, pattern: str) -> float:
        """Probability that a document with these votes is good."""
        odds = math.log(self.good / (1 - self.good))
        for vote, (on_good, on_bad) in zip(pattern, self.bad_votes, strict=True):
            if vote == "b":
                odds += math.log(on_good / on_bad)
            elif vote == "g":
                odds += math.log((1 - on_good) / (1 - on_bad))
        return 1 / (1 + math.exp(-odds))


def estimate_votes(patterns: dict[str, int], n_rules: int, rounds: int = 200) -> VoteModel:
    """Fit a ``VoteModel`` to the number of documents with each vote pattern.

    Prior counts of one document in a hundred say that rules seldom vote bad on
    good documents and often on bad ones.  They keep the two classes apart
    where a corpus has only one of them.
    """
    total = sum(patterns.values())
    prior = max(1.0, total / 100)
    model = VoteModel(0.9, [(BAD_ON_GOOD, BAD_ON_BAD)] * n_rules)
    for _ in range(rounds):
        before = model
        chance = {p: model.chance(p) for p in patterns}
        good = sum(n * chance[p] for p, n in patterns.items())
        rates = []
        for k in range(n_rules):
            cast = [(p[k] == "b", n, chance[p]) for p, n in patterns.items() if p[k] != "-"]
            on_good = (sum(n * c for b, n, c in cast if b) + BAD_ON_GOOD * prior) / (sum(n * c for _, n, c in cast) + prior)
            on_bad = (sum(n * (1 - c) for b, n, c in cast if b) + BAD_ON_BAD * prior) / (sum(n * (1 - c) for _, n, c in cast) + prior)
            rates.append((on_good, on_bad))
        model = VoteModel((good + 0.9 * prior) / (total + prior), rates)
        if abs(model.good - before.good) < 1e-9:
            break
    return model


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES, keep_from: float = KEEP_FROM) -> DataFrame:
    """Per row of ``docs``: its statistics, ``base_failed``, its ``votes``, the
    probability ``good`` that it is a good document, and whether it is ``kept``.

    A text of fewer than ``MIN_WORDS`` words, or with more than half of its
    words in repeated windows, fails outright; null and empty texts do so too.
    Repeated rows count as often as they come.  Other columns are not read.
    """
    rows = saved(text_statistics(docs).withColumn("votes", votes(rules)), "text_statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    patterns = {r.votes: r["count"] for r in rows.groupBy("votes").count().collect()}
    model = estimate_votes(patterns, len(rules))
    # The estimate is a sum over rules, so it needs no table of patterns.
    odds = F.lit(math.log(model.good / (1 - model.good)))
    for k, (on_good, on_bad) in enumerate(model.bad_votes, 1):
        vote = F.substring("votes", k, 1)
        odds += F.when(vote == "b", math.log(on_good / on_bad)).when(
            vote == "g", math.log((1 - on_good) / (1 - on_bad))).otherwise(0.0)
    good = 1 / (1 + F.exp(-odds))
    return rows.select("*", failed.alias("base_failed"), good.alias("good")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("good") >= keep_from))
