"""Lexical search, periodic runs and source mixtures against brute force. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from meterflow.llm import lexical_search, mixing, repetition

SCHEMA = "doc_id long, text string, source string, score long, item_id long, words string, m long, runs long, size long, copies long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["Ünder", "ünder", "UPPER", "upper", "日本"]
    some = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    found = [some(rng.choice([1, 3, 20, 20, 80])) for _ in range(300)]
    return [*found, found[3], found[3], None, "", " -- ", some(30000), "alone"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    source = lambda i: None if i % 50 == 0 else "hot" if i % 3 else f"s{i % 7}"
    rows = [(i, t, source(i), 1, 2, "x", 3, 4, 5, 6) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower)


def best_documents(texts, items, top):
    held = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    n, total = len(held), sum(sum(c.values()) for c in held.values())
    for item, text in items:
        scores = Counter()
        for term in terms(text):
            having = {i: c[term] for i, c in held.items() if term in c}
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(having) + 1)))
            for i, tf in having.items():
                m = 75 + 25 * sum(held[i].values()) * n // total
                scores[i] += weight * (10**9 * tf // (1000 * tf + 12 * m))
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1))


def test_search_equals_scoring_every_document(spark, docs, texts, monkeypatch):
    items = [(1, "w1 w2 w2, UPPER ünder"), (2, texts[4]), (3, "alone"), (4, "unheard of"), (5, None), (6, ""), (7, texts[-2])]
    wanted = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id long, text string").selectExpr("*", "1 AS doc_id", "2 AS rank")
    expected = list(best_documents(texts, items, 20))
    ranked = lambda: sorted(tuple(r) for r in lexical_search.similar_documents(docs, wanted).collect())
    assert ranked() == expected
    # The same with several passes, small strata and small score tables.
    monkeypatch.setattr(lexical_search, "TEXTS_PER_PASS", 3)
    monkeypatch.setattr(lexical_search, "SCORES", 200)
    assert ranked() == expected


def test_search_in_nothing(spark, docs):
    none = spark.createDataFrame([], SCHEMA)
    assert lexical_search.similar_documents(none, docs.select("item_id", "text")).count() == 0
    assert lexical_search.similar_documents(docs, none).count() == 0


def test_runs_and_what_collapses(spark):
    line = "one two three four five six seven eight"
    rows = {1: "start " + " ".join([line] * 4) + " one two end", 2: "a " * 23, 3: "a " * 24, 4: "A a " * 12, 5: None, 6: "",
            7: " ".join([line] * 3), 8: " ".join(["a a b " * 5, "c " * 30]), 9: "x " * 100_000}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows.items()], "doc_id long, text string, runs string, start long")
    got = {r.doc_id: r for r in repetition.collapse_runs(docs.union(docs.filter("doc_id = 3"))).collect()}
    runs = {i: [tuple(x) for x in r.runs] for i, r in got.items()}
    assert runs == {1: [(1, 34, 8)], 2: [], 3: [(0, 24, 1)], 4: [(0, 24, 2)], 5: [], 6: [], 7: [(0, 24, 8)], 8: [(15, 30, 1)], 9: [(0, 100_000, 1)]}
    assert got[1].collapsed == f"start {line} end" and got[5].collapsed == "" and got[9].collapsed == "x"
    assert repetition.collapse_runs(docs.limit(0)).count() == 0


def test_mixture_meets_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.size == len((texts[r.doc_id] or "").split()) and r.taken == r.copies * r.size and 0 <= r.copies <= 3 for r in rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights, full = {s: i % 3 + 1 for i, s in enumerate(names)}, set()
    while True:
        share = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / sum(weights[s] for s in names if s not in full)
        more = {s for s in names if s not in full and share * weights[s] > 3 * sizes[s]}
        if not more:
            break
        full |= more
    assert target == pytest.approx({s: 3 * sizes[s] if s in full else share * weights[s] for s in names})
    for s in names:
        assert abs(taken[s] - target[s]) <= max(r.size for r in rows if r.source == s) / 2
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in rows}


def test_mixture_of_blocks_keeps_words_and_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 50)
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat('w ', cast(1 + id % 97 AS int)) AS text", "if(id % 2 = 0, 'a', 'b') AS source")
    rows = mixing.mix_sources(docs).toPandas()
    for _, part in rows.groupby("source"):
        due = part.target.iloc[0] / part.source_size.iloc[0]
        assert abs(part.taken.sum() - part.target.iloc[0]) <= part["size"].max() / 2
        assert abs(part.copies.sum() - due * len(part)) < 5


def test_mixture_of_nothing(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    empty = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert [(r.size, r.taken, r.target) for r in mixing.mix_sources(empty).collect()] == [(0, 0, 0.0)] * 2
