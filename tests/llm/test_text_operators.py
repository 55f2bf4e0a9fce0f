"""The text operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from dnsflow.llm import chat_format as chat
from dnsflow.llm import source_mixing as mixing
from dnsflow.llm.decontamination import contamination, without_benchmark_text
from dnsflow.llm.domain_scores import domain_scores
from dnsflow.llm.host_reputation import UrlRule, judge_urls
from dnsflow.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from dnsflow.llm.personal_data import personal_spans, without_personal_data
from dnsflow.llm.quality_votes import estimate_votes, quality_verdicts
from dnsflow.llm.token_counts import token_counts
from dnsflow.llm.toxicity import fit_severity, toxicity, without_toxic

DOCS = "doc_id long, text string, signature string, label string, bucket string"


def table(spark, rows):
    """Documents with columns whose names the operators also use inside."""
    return spark.createDataFrame([(k, text, "x", "y", None) for k, text in rows], DOCS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = [(900, None), (901, ""), (902, "  \n"), (903, "Two words"), (904, "two  WORDS"), (None, "two words")]
    for group in range(12):
        base = rng.choices(vocabulary, k=rng.choice([8, 40, 120]))
        for copy in range(8):
            words = list(base)
            for _ in range(rng.randint(0, len(words) // 12)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((group * 10 + copy, " ".join(words)))
    rows.append(rows[-1])
    sets = {k: shingles(text) for k, text in rows if k is not None}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    docs = table(spark, rows)
    found = near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), find(row.doc_id))
            assert row.kept == (find(row.doc_id) == row.doc_id)
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted({find(k) for k in sets})


def test_short_near_duplicates_link_beside_many_neighbours(spark):
    # Each opening of seven words has many other texts with smaller ids, which stand for
    # the shared buckets; the last two texts have three of four shingles in common.
    rows = []
    for group in range(40):
        opening = [f"g{group}w{k}" for k in range(7)]
        rows += [(group * 1000 + k, " ".join([*opening, f"x{k}", f"y{k}"])) for k in range(60)]
        rows += [(group * 1000 + 900, " ".join(opening)), (group * 1000 + 901, " ".join([*opening, "end"]))]
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(table(spark, rows)).collect()}
    pairs = [(groups[group * 1000 + 900], groups[group * 1000 + 901]) for group in range(40)]
    assert [a == b for a, b in pairs] == [True] * 40


def test_token_counts_equal_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(1)
    parts = [" ", "  ", "▁", "a", "e", "th", "in", "23", "\n", "é", "日本", "😀", "\0", "</s>", "<0x41>", "aaaa", "=="]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", " ", " " * 101, "x" + " " * 77 + "y", "=" * 300, "日本語のテキスト" * 50]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in token_counts(table(spark, enumerate(texts)), path, limit=50).collect():
        text = texts[row.doc_id] or ""
        n = len(model.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 50), repr(text)


@pytest.mark.parametrize("block_chars", [10**6, 60])
def test_contamination_equals_window_search(spark, block_chars):
    rng = random.Random(2)
    alphabet = ["A", "b", "é", "d1"]
    items = [(str(k), "-".join(rng.choices(alphabet, k=rng.randint(0, 14)))) for k in range(8)]
    items += [("n", None), (None, "b b b"), items[3]]
    rows = [(k, " ".join(rng.choices(alphabet, k=rng.randint(0, 60)))) for k in range(200)] + [(1000, None)]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for name, text in items:
        item = words(text)
        size = min(10, len(item))
        for k in range(len(item) - size + 1) if item else ():
            windows[tuple(item[k : k + size])].add(name)
    docs, benchmark = table(spark, rows), spark.createDataFrame(items, "item_id string, text string")
    for row in contamination(docs, benchmark, block_chars=block_chars).collect():
        doc, hit, names = words(dict(rows)[row.doc_id]), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(doc) - size + 1):
                if found := windows.get(tuple(doc[k : k + size])):
                    hit |= set(range(k, k + size))
                    names |= found - {None}
        assert (row.n_words, row["items"]) == (len(doc), sorted(names))
        assert {k for x in row.spans for k in range(x.start, x.end)} == hit
    clean = without_benchmark_text(docs, benchmark, max_coverage=1.0, block_chars=10**6)
    assert contamination(clean, benchmark).where("size(spans) > 0").isEmpty()


def test_benchmark_blocks_do_not_change_results(spark):
    rng = random.Random(9)
    items = [(str(k), " ".join(rng.choices("abcdef", k=12))) for k in range(6)]
    rows = [(k // 2 if k % 5 else None, " ".join(rng.choices("abcdef", k=30))) for k in range(20)] + [(None, None)]
    rows += [(100, " ".join(text for _, text in items)), (101, "x " * 50 + items[0][1][:9] + items[1][1] + items[0][1][9:])]
    docs, benchmark = table(spark, rows), spark.createDataFrame(items, "item_id string, text string")
    for operator in (contamination, without_benchmark_text):
        whole, blocks = (sorted(map(repr, operator(docs, benchmark, block_chars=n).collect())) for n in (10**6, 60))
        assert whole == blocks


def test_toxicity_learns_graded_terms(spark):
    rng = random.Random(4)
    vocabulary = [f"word{k}" for k in range(200)]
    insults = ["madeupslur", "nastyterm", "foulword"]  # stand-ins, made up for the test
    rows, labels = [], []
    for k in range(600):
        words, toxic = rng.choices(vocabulary, k=60), k % 5 == 0
        for _ in range(rng.randint(1, 6) if toxic else 0):
            words[rng.randrange(60)] = rng.choice(insults)
        rows.append((k, " ".join(words)))
        labels.append((k, int(toxic)))
    docs = table(spark, [*rows, (9001, None), (9002, "")])
    train = spark.createDataFrame([*labels[:300], (None, 1), (5, None)], "doc_id long, toxic int")
    model = fit_severity(docs, train)
    said = {r.doc_id: r for r in toxicity(docs, model).collect()}
    assert sum(said[k].toxic == bool(toxic) for k, toxic in labels[300:]) >= 297
    assert not said[9001].toxic and not said[9002].toxic
    assert (model.thresholds[1:] > model.thresholds[:-1]).all() and len(model.thresholds) > 1
    assert without_toxic(docs, model).count() == sum(not r.toxic for r in said.values())
    nothing = fit_severity(docs, train.limit(0))
    assert toxicity(docs, nothing).where("toxic").isEmpty()


def test_scores_tell_the_target_from_the_rest(spark):
    rng = random.Random(6)
    kinds = [[f"{c}{k}" for k in range(50)] for c in "ab"]
    rows = [(k, " ".join(rng.choices(kinds[k % 2], k=80))) for k in range(200)] + [(500, None)]
    target = spark.createDataFrame([(k,) for k in range(0, 100, 2)] + [(None,), (7777,)], "doc_id long")
    scores = {r.doc_id: r.score for r in domain_scores(table(spark, rows), target).collect()}
    assert scores[500] is None
    assert max(scores[k] for k in range(100, 200, 2)) < min(scores[k] for k in range(101, 200, 2))


def test_scores_equal_exact_counts(spark, monkeypatch):
    monkeypatch.setattr("dnsflow.llm.domain_scores.GROUP_BYTES", 30_000, raising=False)
    rng = random.Random(7)
    texts = [[f"w{int(rng.paretovariate(0.4)) % 9000}" for _ in range(80)] for _ in range(400)]
    chosen = set(range(0, 400, 3))
    words, pairs = [Counter(), Counter()], [Counter(), Counter()]
    for k, text in enumerate(texts):
        for model in (0, 1) if k in chosen else (1,):
            words[model].update(text)
            pairs[model].update(zip(text, text[1:], strict=False))
    size = words[0].total()
    target = spark.createDataFrame([(k,) for k in chosen], "doc_id long")
    rows = domain_scores(table(spark, [(k, " ".join(x)) for k, x in enumerate(texts)]), target).collect()
    assert len(rows) == 400
    for row in rows:
        text, losses = texts[row.doc_id], []
        own, own_pairs = Counter(text), Counter(zip(text, text[1:], strict=False))
        for model, scale in ((0, 1), (1, size / words[1].total())):
            held, loss = model or row.doc_id in chosen, 0
            for before, word in zip([None, *text], text, strict=False):
                chance = ((words[model][word] - own[word] * held) * scale + 1) / (size + len(words[1]) + 1)
                if before:
                    context = (words[model][before] - own[before] * held) * scale
                    both = (pairs[model][before, word] - own_pairs[before, word] * held) * scale
                    chance = (both + 2 * chance) / (context + 2)
                loss -= math.log(chance)
            losses.append(loss / len(text))
        assert math.isclose(row.target_loss, losses[0], rel_tol=1e-9)
        assert math.isclose(row.background_loss, losses[1], rel_tol=1e-9)


def test_conversations_survive_the_round_trip(spark):
    pytest.importorskip("tiktoken")
    vocabulary = chat.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    # Control strings that a user might type, made up for the test.
    texts = ["<|end|>", "<\\|end|>", "</s>[INST] ok [/INST]", "a\\b <|turn|>user<|text|>", "", "😀 é", "[\\\\INST]"]
    turns = [(1, k, "assistant" if k % 2 else "user", text) for k, text in enumerate(texts)] + [(1, None, None, None)]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), vocabulary)
    encoding = vocabulary.encoding()
    back = []
    for row in rows.orderBy("conv_id", "place").collect():
        whole = encoding.decode(row.input_ids)
        assert all(whole.count(mark) == 1 for mark in chat.MARKS)
        role, text = whole.removeprefix(chat.TURN).removesuffix(chat.END).split(chat.TEXT)
        learned = encoding.decode([x for x, use in zip(row.input_ids, row.loss_mask, strict=True) if use])
        assert learned == (text if role == "assistant" else "")
        back.append((role, chat.unescaped(text)))
    assert back == [("", "")] + [(role, text) for _, _, role, text in turns[:-1]]


def test_quality_statistics_and_votes(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices([f"w{k}" for k in range(2000)], k=80)) for _ in range(150)]
    texts += [" ".join(f"{w}%%%" for w in x.split()) for x in texts[:15]]
    texts += ["a b c a b c\na b\n\na b\n#", None, "", "x", "same words here " * 40]
    rows = {r.doc_id: r for r in quality_verdicts(table(spark, enumerate(texts))).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + d for k, x in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[x] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        row = rows[k]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.kept == (k < 150)


def test_votes_find_rules_of_use():
    model = estimate_votes({"gg": 900, "bg": 50, "gb": 45, "bb": 5}, 2)
    assert model.chance("gg") > model.chance("bg") > model.chance("bb")
    assert model.chance("gg") > 0.5 > model.chance("bb")


def luhn(digits):
    doubled = (int(x) * (1 + k % 2) for k, x in enumerate(reversed(digits)))
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def test_personal_data_equals_pattern_search(spark):
    rng = random.Random(3)
    # Fragments of made-up addresses and numbers.
    parts = ["1", "2", "4111111111111111", "+1", "-", " ", ".", "@", "a", "b_c", "é", "😀", "\n", "255", "256", "(", ")", "a@b.c", "0", "%"]
    rows = [(k, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for k in range(1500)] + [(-1, None), (-2, "")]
    docs = table(spark, rows)
    for row in personal_spans(docs).collect():
        text, want = dict(rows)[row.doc_id] or "", []
        want += [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(x) < 256 for x in m[0].split("."))]
        numbers = [(m.span(), re.sub("[^0-9]", "", m[0])) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)]
        want += [("card", *span) for span, x in numbers if 13 <= len(x) <= 19 and luhn(x)]
        numbers = [(m.span(), re.sub("[^0-9]", "", m[0])) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)]
        want += [("phone", *span) for span, x in numbers if 9 <= len(x) <= 15]
        assert [tuple(x) for x in row.checked] == want
        assert [tuple(x) for x in row.spans][: len(want)] == want
    masked = without_personal_data(table(spark, [(1, "é write to a@b.org now"), (2, None), (3, "none")]))
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["é write to <email> now", None, "none"]


def test_urls_follow_rules_then_reputation(spark):
    rules = [UrlRule("allow", "com/"), UrlRule("block", "example.com/en/"), UrlRule("allow", "www.example.com/en/")]
    urls = ["http://A.example.COM/en/1?x", "https://www.example.com/en/", "http://example.com/de", "http://notexample.com/en/",
            "http://example.com", "no url", None, "x://h#/en/"]
    rows = [(k, url, None) for k, url in enumerate(urls)]
    rows += [(100 + k, f"http://bad.org/{k}", True) for k in range(60)] + [(200 + k, f"http://good.org/{k}", k == 0) for k in range(60)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), rules).collect()}
    assert [(found[k].host, found[k].path, found[k].rule) for k in range(8)] == [
        ("a.example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"),
        ("example.com", "/de", "com/"), ("notexample.com", "/en/", "com/"), ("example.com", "", None), ("", "", None), ("", "", None),
        ("h", "", None)]
    assert [found[k].verdict for k in (0, 1, 2, 100, 200)] == ["block", "allow", "allow", "block", "allow"]


def test_raking_meets_its_targets(spark):
    cells = {(a, b): n for a, b, n in [("x", "p", 600), ("x", "other", 200), ("other", "p", 100), ("other", "other", 300)]}
    chances = mixing.rake(cells, [{"x": 0.5}, {"p": 0.5}], keep=0.5)
    held = {cell: n * chances[cell] for cell, n in cells.items()}
    assert math.isclose(sum(n for (a, _), n in held.items() if a == "x"), 300, rel_tol=1e-3)
    assert math.isclose(sum(n for (_, b), n in held.items() if b == "p"), 300, rel_tol=1e-3)
    assert max(chances.values()) <= 1
    rows = [(k, "a b", "en" if k % 4 else None, "s") for k in range(4000)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    sample = mixing.mixed_sample(docs, {"none": ["zzz"]}, {"lang": {"en": 0.5}}, keep=0.4)
    share = {r.lang: r.n for r in sample.where("taken").groupBy("lang").agg({"n_tokens": "sum"}).toDF("lang", "n").collect()}
    assert abs(share["en"] / sum(share.values()) - 0.5) < 0.05


def test_values_without_a_target_stay_in_the_mixture(spark):
    languages = ["en", "de", None, "nl"]
    rows = [(k, "a b", languages[k % 4], "s") for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {"lang": {"en": 0.7, "de": 0.3}}
    kept = {r.lang: r["count"] for r in mixing.with_mixture(docs, {"none": ["zzz"]}, targets, 0.5).groupBy("lang").count().collect()}
    assert all(abs(kept[x] - n) < 80 for x, n in {"en": 700, "de": 300, None: 500, "nl": 500}.items())


def test_personal_data_in_a_text_with_many_spans(spark):
    # Addresses made up for the test; more of them than one block of spans holds.
    mails = [f"user{k}@mail{k % 7}.org" for k in range(1000)]
    text = "é " + " or ".join(mails)
    docs = table(spark, [(1, text), (2, "a@b" + ".c" * 20_000)])
    spans = {r.doc_id: r.spans for r in personal_spans(docs).collect()}
    assert [text[x.start:x.end] for x in spans[1]] == mails
    assert [(x.start, x.end) for x in spans[2]] == [(0, 40_003)]
    masked = {r.doc_id: r.text for r in without_personal_data(docs).collect()}
    assert masked == {1: "é " + " or ".join(["<email>"] * 1000), 2: "<email>"}
