"""Manifest, spelling variants and learned quality against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dnsflow.llm import merkle_manifest as manifest
from dnsflow.llm import quality_classifier as quality
from dnsflow.llm import spelling_variants as spelling

LEAVES = "doc_id long, source string, leaf string, changed string, tree string, at long, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """The root of ``nodes``, and what stands beside each node's path to it."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            run = place - place % 3
            path.append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 3])))
        places = [place // 3 for place in places]
        nodes = [sha("".join(nodes[k : k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_versions_equal_whole_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK_NODES", 3**levels)
    rng = random.Random(3)
    sizes = {None: 4, "": 1, "-": 2, "=": 3, "big": 100, "é": 28}
    ids = iter(rng.sample(range(1000), 200))
    rows = [(next(ids), source, sha(f"{source}{k}"), sha(f"new{source}{k}") if k % 2 else None)
            for source, n in sizes.items() for k in range(n)]
    rows += [(rows[5][0], "big", sha("same id"), None), (None, "big", sha("no id"), sha("changed"))]
    trees = {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        members = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees[source] = (members, *climb([r[2] for r in members]))
    root, upper = climb([subroot for _, subroot, _ in trees.values()])
    want = []
    for (members, subroot, paths), above in zip(trees.values(), upper):
        for (doc_id, _, leaf, changed), path in zip(members, paths):
            version = [changed or leaf]
            for left, right in path + above:
                version.append(sha(left + version[-1] + right))
            want.append((doc_id, leaf, subroot, root, tuple(path + above), tuple(version)))
            assert (version[-1] == root) == (changed is None)
    found = manifest.versioned_manifest(spark.createDataFrame([(*r, "x", 7, "y") for r in rows], LEAVES)).collect()
    got = [(*r[:4], tuple(map(tuple, r.siblings)), tuple(r.version)) for r in found]
    assert Counter(got) == Counter(want)


def test_manifest_of_nothing(spark):
    assert manifest.versioned_manifest(spark.createDataFrame([], LEAVES)).isEmpty()


def test_leaf_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(1, None, "-", "é")], "a long, b string, c string, d string")
    assert row.select(manifest.leaf_digest(*map(F.col, "abcd"))).first()[0] == sha("1:1-1:-2:é")


def apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


@pytest.mark.parametrize("node_words", [1, 20_000])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, node_words):
    monkeypatch.setattr(spelling, "MAX_NODE_WORDS", node_words)
    rng = random.Random(8)
    base = ["".join(rng.choices("aeinrstéz", k=rng.randint(7, 10))) for _ in range(12)] + ["e" * 300, "aaaaaaa"]
    n = Counter({"letters": 300, "lettersu": 30, "lettersuv": 3})  # one leads to the next
    for k, word in enumerate(base):
        n[word] += 3 * 10 ** (k % 4)
        for _ in range(12):
            at = rng.randrange(len(word))
            near = word[:at] + rng.choice(["", "x", "o" + word[at], "ab"]) + word[at + 1 :]
            n[near] += rng.choice([1, 2, 30])
    rows = [(word,) for word, count in n.items() for _ in range(count)] + [(None,), ("short",), ("short",)]
    kept = {word: count for word, count in n.items() if count > 1 and len(word) >= 7}
    near = {word: [other for other in kept if apart(word, other)] for word in kept}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-kept[x], x), default=None)
        if best and kept[best] >= 10 * kept[word]:
            form[word] = best
    want = []
    for word in kept:
        root = word
        while root in form:
            root = form[root]
        want.append((word, form.get(word), root, kept[word], len(near[word]), kept.get(form.get(word))))
    assert any(root not in (word, first) for word, first, root, *_ in want)
    assert Counter(map(tuple, spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect())) == Counter(want)


def test_no_words_no_variants(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "only short ones")], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.words_of(docs)).isEmpty()


def test_words_are_whole_runs_of_letters(spark):
    text = "Straßenbahn ÜBERMUT x" + "y" * 50_000 + " abcdef3ghijklmn ab-cdefghi"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    want = ["straßenbahn", "Übermut", "x" + "y" * 50_000, "ghijklmn", "cdefghi"]
    assert [r.word for r in spelling.words_of(docs).collect()] == want


def made_up_text(rng, good):
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 200))]
    return " ".join(words) + "." if good else " ".join(word.upper() + "!!" for word in words)


def test_quality_is_learned_without_bad_examples(spark):
    rng = random.Random(2)
    truth = {k: rng.random() < 0.7 for k in range(1200)}
    rows = [(k, made_up_text(rng, good)) for k, good in truth.items()]
    trusted = [(k,) for k, good in truth.items() if good and k % 3 == 0] + [(None,), (5_000,), (0,), (0,)]
    odd = [(2_000, None), (2_001, ""), (2_002, "x" * 3_000_000), (2_003, " " * 1_000_000), (None, rows[0][1]), rows[0]]
    docs = spark.createDataFrame([(*r, 0.1, True) for r in rows + odd], "doc_id long, text string, features double, trusted boolean")
    found = quality.quality_scores(docs, spark.createDataFrame(trusted, "doc_id long")).collect()
    assert Counter(r.doc_id for r in found) == Counter(k for k, _ in rows + odd)
    assert all(0 <= r.score <= 1 and r.good == (r.score >= 0.3) for r in found)
    score = {r.doc_id: r.score for r in found}
    assert score[2_000] == score[2_001]
    unseen = [k for k in truth if k % 3]
    assert sum((score[k] >= 0.3) == truth[k] for k in unseen) > 0.98 * len(unseen)


def test_quality_without_trusted_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    nobody = spark.createDataFrame([], "doc_id long")
    assert [tuple(r) for r in quality.quality_scores(docs, nobody).collect()] == [(1, 0.5, True)]
    assert quality.quality_scores(docs.limit(0), nobody).isEmpty()


def test_text_features_count_whole_texts(monkeypatch):
    monkeypatch.setattr(quality.ta, "WINDOW", 7)
    texts = ["", None, "Ab 1|é\n", "x x x yy! " * 9, "", "Ö"]
    got = quality.text_features(pa.array(texts))
    for row, text in zip(got, texts):
        data, words = (text or "").encode(), re.findall(r"[^ \n]+", text or "")
        kinds = Counter(next(k for k, kind in enumerate(quality.KINDS) if byte in kind) for byte in data)
        again = sum(a == b for a, b in itertools.pairwise(word.lower() for word in words))
        n = max(len(words), 1)
        want = [np.sqrt(kinds[k] / max(len(data), 1)) for k in range(len(quality.KINDS))]
        want += [np.log1p(len(words)), np.log1p(sum(len(w.encode()) for w in words) / n),
                 len({w.lower() for w in words}) / n, np.sqrt(again / n)]
        assert np.allclose(row, want)
