"""Ranked search against direct scoring of every document, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from qalam.llm import lexical

SCHEMA = "doc_id long, text string, term string"


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items):
    counts = {i: Counter(terms(text)) for i, text, _ in docs}
    counts = {i: c for i, c in counts.items() if c}
    n_docs, n_terms = len(counts), sum(sum(c.values()) for c in counts.values())
    found_in = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, count in counts.items():
            spread = 10 + 90 * sum(count.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * spread))
                        for t in set(terms(text)) if count[t])
            if score:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)]
    return sorted(out)


def made_up(seed=1):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Éa", "éa", "ÀB", "漢字", "a" * 400]
    line = lambda n: "".join(rng.choice(words[:12] if rng.random() < 0.6 else words) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    docs = [(i * 2, line(rng.choice([1, 5, 30, 200])), "x") for i in range(500)]
    docs += [(2001 + i, docs[7][1], None) for i in range(30)]
    docs += [(5000, None, "x"), (5002, "", "x"), (5004, " ... ", "x"), (5006, line(30_000), "x"), (5008, "THE End" + "ü" * 70_000 + " w1 w2", "x")]
    return docs, [(i, line(12)) for i in range(25)] + [(50, None), (51, ""), (52, "nowhere"), (53, "end w1"), (54, docs[7][1])]


@pytest.mark.parametrize("small", [False, True])
def test_matches_direct_scoring(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(lexical, "BLOCK_DOCUMENTS", 60)
        monkeypatch.setattr(lexical, "BUNDLE_ITEMS", 7)
    docs, items = made_up()
    found = lexical.rank_documents(spark.createDataFrame(docs, SCHEMA).repartition(5), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items)


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "apple pie", "x"), (1, "plum", "x"), (2, "apple", "x"), (3, "tea", "x"), (None, "plum", "x")], SCHEMA)
    items = spark.createDataFrame([(7, "apple"), (7, "plum"), (None, "tea")], "item_id long, text string")
    want = brute_force([(1, "apple pie plum", ""), (2, "apple", ""), (3, "tea", "")], [(7, "apple plum")])
    assert sorted(map(tuple, lexical.rank_documents(docs, items).collect())) == want
    assert lexical.rank_documents(docs.limit(0), items).count() == 0
    assert lexical.rank_documents(docs, items.limit(0)).count() == 0
