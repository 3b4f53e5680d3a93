"""SimHash groups against direct hashing and comparison of all pairs, on texts made up for the test."""

import random
import re

import numpy as np
import xxhash

from qalam.llm import simhash
from qalam.llm.graph import connected_components


def direct_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_matches_direct_comparison(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdÉ", k=4)) for _ in range(50)]
    base = [rng.choices(words, k=900) for _ in range(8)]
    texts = [None, "", " \n ", "One", "one  TWO", "x y z"]
    for text in base:
        for _ in range(6):
            copy = list(text)
            copy[rng.randrange(900)] = rng.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i * 2 + 1, t) for i, t in enumerate(texts)], "doc_id long, text string")
    prints = {i * 2 + 1: direct_fingerprint(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] < group[b]:
                    group[b], changed = group[a], True
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert len(set(group.values())) < len(set(prints.values()))


def test_long_text_in_pieces(monkeypatch):
    text = " ".join(str(i) for i in range(3000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "PIECE", 100)
    assert simhash.fingerprint(text) == whole
    assert whole % (1 << 64) == direct_fingerprint(text)


def test_links_of_a_file_join_all_close_fingerprints():
    file = np.array([0, 1, 3, 7, 1 << 20, -1], np.int64)
    assert len(simhash.links_within(file)) == 4


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {101: 100}
