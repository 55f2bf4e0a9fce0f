"""The estimate behind the quality vote against a document-by-document version, and its verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from dnsflow.llm.quality_votes import BAD_ON_BAD, BAD_ON_GOOD, estimate_votes, quality_verdicts


def estimated_one_by_one(ballots, rounds):
    """Chance of every ballot to be good, by expectation-maximisation over single documents."""
    n_rules, n = len(ballots[0]), len(ballots)
    share, extra = 0.9, max(1.0, n / 100)
    on_good, on_bad = [BAD_ON_GOOD] * n_rules, [BAD_ON_BAD] * n_rules

    def chances():
        out = []
        for ballot in ballots:
            good, bad = share, 1 - share
            for vote, x, y in zip(ballot, on_good, on_bad, strict=True):
                good *= {"b": x, "g": 1 - x, "-": 1}[vote]
                bad *= {"b": y, "g": 1 - y, "-": 1}[vote]
            out.append(good / (good + bad))
        return out

    for _ in range(rounds):
        chance = chances()
        for k in range(n_rules):
            voted = [(b[k] == "b", c) for b, c in zip(ballots, chance, strict=True) if b[k] != "-"]
            on_good[k] = (sum(c for bad, c in voted if bad) + BAD_ON_GOOD * extra) / (sum(c for _, c in voted) + extra)
            on_bad[k] = (sum(1 - c for bad, c in voted if bad) + BAD_ON_BAD * extra) / (sum(1 - c for _, c in voted) + extra)
        share = (sum(chance) + 0.9 * extra) / (n + extra)
    return chances()


def test_estimate_equals_one_by_one():
    rng = random.Random(4)
    ballots = []
    for _ in range(800):
        rates = [0.6, 0.5, 0.7, 0.1] if rng.random() < 0.2 else [0.01, 0.03, 0.02, 0.1]
        ballots.append("".join("-" if rng.random() < 0.1 else "b" if rng.random() < x else "g" for x in rates))
    model = estimate_votes(Counter(ballots), 4, rounds=40)
    for ballot, chance in zip(ballots, estimated_one_by_one(ballots, 40), strict=True):
        assert model.chance(ballot) == pytest.approx(chance, abs=1e-6)


def test_one_bad_vote_may_be_outvoted(spark):
    rng = random.Random(6)
    vocabulary = ["the", "of", "and"] * 100 + [f"word{k}" for k in range(3000)]

    def line(n):
        return " ".join(rng.choices(vocabulary, k=n))

    clean = [line(100) for _ in range(300)]
    # A short refrain between long lines: many lines repeat, but few words do.
    refrains = ["\n".join(x for _ in range(4) for x in (line(60), "the end")) for _ in range(4)]
    junk = [re.sub(r"\b(?= |$)", "%%%", x) for x in clean[:30]] + [line(60).upper().replace(" ", "!! ") for _ in range(30)]
    rows = quality_verdicts(spark.createDataFrame(list(enumerate(clean + refrains + junk)), "doc_id long, text string"))
    found = {r.doc_id: r for r in rows.collect()}
    assert all(found[k].votes.count("b") == 1 for k in range(300, 304))
    assert {k for k, r in found.items() if r.kept} == set(range(304))


def test_repeated_words_of_a_long_text(spark):
    rng = random.Random(7)
    words = [str(rng.randrange(90)) for _ in range(400_000)]
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
    row = quality_verdicts(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))


def test_no_documents(spark):
    assert quality_verdicts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
