"""The other corpus operators on small tables made up for the test, odd and empty ones included."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from qalam.llm import language, mixing, neighbours, scoring, sharding, sketches, toxicity
from qalam.llm.common import stored

DOCS = "doc_id long, text string, lang string, source string"


def test_language_of_held_out_and_odd_texts(spark):
    rows = [(i, ("the cat and the dog " if i % 2 else "der hund und die katze ") * 3 + str(i), "en" if i % 2 else "de", "s") for i in range(60)]
    docs = spark.createDataFrame(rows + [(100, None, "en", "s"), (101, "12 !", None, "s")], DOCS)
    model = language.fit_on_documents(docs)
    found = {r.doc_id: r.found.lang for r in docs.select("doc_id", language.language_of(spark, model, F.col("text")).alias("found")).collect()}
    assert found == {i: lang for i, _, lang, _ in rows} | {100: "und", 101: "und"}


def test_language_stage_removes_what_it_cannot_tell(spark):
    rows = [(i, ("the cat and the dog " if i % 2 else "der hund und die katze ") * 3, "en" if i % 2 else "de", "s") for i in range(60)]
    odd = [(100, None, "en", "s"), (101, "12 !", None, "s"), (102, "the dog and the cat", None, "s"), (103, "a", "en", None)]
    docs = spark.createDataFrame(rows + odd, DOCS).withColumn("found", F.lit(1))
    kept = {r.doc_id: r.lang for r in language.keep_identified(docs, least_score=0.6).collect()}
    assert kept == {i: lang for i, _, lang, _ in rows} | {102: "en"}
    assert {r.lang for r in language.keep_identified(docs, languages=["de"], least_score=0.6).collect()} == {"de"}
    assert language.keep_identified(docs).columns == docs.columns


def test_tables_without_labels(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text", None, "s"), (2, None, None, "s")], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for n, table in enumerate((docs, docs.limit(0))):
        folder = tmp_path / str(n)
        folder.mkdir()
        table.write.parquet(str(folder / "documents.parquet"))
        labels.write.parquet(str(folder / "labels.parquet"))
        assert {r.lang_pred for r in language.identify_languages(spark, str(folder)).collect()} == ({"und"} if n == 0 else set())
        assert {r.predicted for r in toxicity.score_toxicity(spark, str(folder)).collect()} == ({0} if n == 0 else set())
    assert language.keep_identified(docs).count() == 0


def test_toxicity_of_texts_it_has_not_learned(spark, sf001):
    scored = toxicity.score_toxicity(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    counts = Counter((r.toxic, r.predicted) for r in scored.collect())
    assert counts[1, 1] >= 0.6 * (counts[1, 0] + counts[1, 1]) and counts[0, 1] <= 0.05 * (counts[0, 0] + counts[0, 1])


def test_shards_fit_and_hold_every_row(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 50), "en", "s") for i in range(500)] + [(900, None, "en", "s"), (901, "y" * 5000, "en", "s")], DOCS)
    rows = sharding.assign_shards(docs, max_bytes=1000).collect()
    assert sorted(r.doc_id for r in rows) == [*range(500), 900, 901]
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.n_bytes
    assert all(sizes[r.shard] == r.shard_bytes for r in rows)
    assert [s for s in sizes.values() if s > 1000] == [5000]
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_written_shards_hold_every_row_once(spark, tmp_path):
    rows = [(i, "x" * (i % 50), "en", "s") for i in range(300)] + [(7, "again", None, "s"), (None, "no id", "en", "s")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("shard", F.lit("own"))
    name = sharding.write_shards(docs, str(tmp_path / "shards"), max_bytes=1000)
    read = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(map(tuple, read.select(*docs.columns).collect())) == Counter((*row, "own") for row in rows)
    assert max(row[1] for row in read.groupBy(name).agg(F.sum(F.octet_length("text"))).collect()) <= 1000
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = sharding.shard_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and all(r.shard == "" and r.depth == 0 and r.shard_bytes == sum(len(row[1]) for row in rows) for r in found)


@pytest.mark.parametrize("weights", [
    {"a": 5, "b": 3, None: 1.5, "c": 0.01}, {"a": 1, "b": 1, "c": 1}, {"big": 0.5} | {str(i): 0.5 / 700 for i in range(700)}])
def test_sources_stay_within_one_block_of_their_share(weights):
    length, total = 20_000, sum(weights.values())
    slots = mixing.pfair_slots(weights, {s: int(length * w / total) + 2 for s, w in weights.items()})
    assert sorted(s for own in slots.values() for s in own if s < length) == list(range(length))
    for source, own in slots.items():
        share = weights[source] / total
        for done, slot in enumerate(s for s in own if s < length):
            assert abs(done - slot * share) < 1 + 1e-6 and abs(done + 1 - (slot + 1) * share) < 1 + 1e-6


def test_rows_get_the_slots_of_their_blocks(spark):
    docs = spark.createDataFrame([(i, "t", "en", None if i % 5 == 0 else "ab"[i % 3 == 0]) for i in range(9000)], DOCS)
    weights = {"a": 2.5, "b": 1.0, None: 0.7}
    rows = mixing.with_slots(docs, weights, block_rows=7).select("row.doc_id", "source", "block", "place", "slot").collect()
    counts = Counter(r.source for r in rows)
    slots = mixing.pfair_slots(weights, {s: -(-n // 7) for s, n in counts.items()})
    assert sorted(r.doc_id for r in rows) == list(range(9000))
    assert all(r.slot == slots[r.source][r.block] for r in rows)
    assert sorted((r.source or "", r.block * 7 + r.place) for r in rows) == sorted((s or "", i) for s, n in counts.items() for i in range(n))


def test_blocks_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_BLOCKS", 10)
    docs = spark.createDataFrame([(i, "t", "en", "ab"[i % 3 == 0]) for i in range(3000)], DOCS)
    rows = mixing.with_slots(docs, {"a": 1.0, "b": 1.0}).collect()
    assert len(rows) == 3000 and Counter(Counter((r.source, r.block) for r in rows).values()) == {300: 9, 200: 1, 100: 1}


def test_mix_keeps_all_rows_and_columns(spark):
    docs = spark.createDataFrame([(i, "t", "en", None if i % 5 == 0 else "ab"[i % 2]) for i in range(300)], DOCS).withColumn("slot", F.lit(7))
    mixed = mixing.order_by_mix(docs)
    assert mixed.columns == docs.columns and sorted(r.doc_id for r in mixed.collect()) == list(range(300))
    assert mixing.order_by_mix(docs.limit(0)).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=6).tolist() for i in range(120)}
    vectors |= {200 + i: vectors[3] for i in range(30)}
    odd = {400: None, 401: [0.0] * 6, 402: [1.0, None, 0.0, 0.0, 0.0, 0.0], 403: [float("nan")] * 6}
    table = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5, probed_share=1.0).orderBy("query_id", "rank").collect()
    for query in (i for i in vectors if i % 20 == 0):
        best = sorted((-round(float(np.dot(v, vectors[query])), 9), i) for i, v in vectors.items() if i != query)[:5]
        assert [r.vec_id for r in found if r.query_id == query] == [i for _, i in best]
    assert not {r.query_id for r in found} & set(odd)


def nearest(spark, vectors, k):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=k).orderBy("query_id", "rank").collect()
    return {query: [r.vec_id for r in found if r.query_id == query] for query, _ in vectors if query % 20 == 0}


def test_few_vectors_are_all_found(spark):
    for seed in range(3):
        vectors = [(i * 10, np.random.default_rng([seed, i]).normal(size=5).tolist()) for i in range(12)]
        assert all(len(found) == 11 for found in nearest(spark, vectors, 20).values())


def test_equal_products_go_to_the_smaller_ids(spark):
    vectors = [(0, [1.0, 0.0, 0.0])] + [(i, [2.0, float(i), float(i * i % 17)]) for i in range(1, 20)] + [(i, [2.0, -float(i), 1.0]) for i in range(21, 31)]
    assert nearest(spark, vectors, 20)[0] == [*range(1, 20), 21]


def test_neighbours_at_the_usual_setting(spark, sf0001):
    table = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect() if r.embedding}
    ids, points = np.array(list(table)), np.array(list(table.values()), float)
    found = {}
    for r in neighbours.search_embeddings(spark, sf0001).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(found[q] & set([i for i in ids[np.lexsort((ids, -(points @ table[q])))] if i != q][:20])) / 20 for q in found]
    assert len(found) == sum(i % 20 == 0 for i in table) and np.mean(hits) >= 0.9


def test_differing_passages_are_counted_exactly(spark):
    sets = [(0, 0, 0), (1, 5, 5), (2, 40, 0), (3, 300, 200), (4, 1, 0)]
    pairs = spark.createDataFrame([(i, [f"{i}.{n}" for n in range(a)], [f"{i}.{n}" for n in range(b, b + 7)]) for i, a, b in sets],
                                  "pair long, a array<string>, b array<string>")
    hashed = pairs.select("pair", *[F.transform(c, lambda x: F.xxhash64(x)).alias(c) for c in "ab"])
    want = {r.pair: len(set(r.a) ^ set(r.b)) for r in pairs.collect()}
    assert {r.pair: r.differing for r in sketches.differing_passages(hashed).collect()} == want


def test_a_long_line_shares_passages_with_its_edited_text(spark, tmp_path):
    rng = np.random.default_rng(5)
    word = lambda first, n: "".join(chr(first + c) for c in rng.integers(0, 26, n))
    texts = [" ".join(word(97, 5) for _ in range(2000)), " ".join(word(97, 5) for _ in range(60)), word(0x4E00, 400), word(97, 3000), None, ""]
    spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in sketches.fingerprint_documents(spark, str(tmp_path)).collect()}
    assert sorted(rows) == [*range(6)]
    assert all(rows[i].near_edited > max(0.2, rows[i].near_next) for i in range(4))
    assert rows[4].near_edited == rows[5].near_edited == 1


def test_stored_fingerprints_tell_the_likeness(spark, tmp_path):
    rng = np.random.default_rng(8)
    texts = [" ".join("".join(map(chr, rng.integers(97, 123, 5))) for _ in range(n)) for n in (30, 45, 60, 20, 3000)] + [None, "", "ü 😀"]
    docs = spark.createDataFrame([(3 * i, t, "en", "s") for i, t in enumerate(texts)], DOCS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = stored(sketches.fingerprint_documents(spark, str(tmp_path)), "test-fingerprints")
    rows = {r.doc_id: r for r in found.withColumn("likeness", sketches.fingerprint_likeness("fingerprint", "edited_fingerprint")).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert rows[3 * i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[3 * i].n_chars == len(text)
        assert (rows[3 * i].fingerprint == rows[3 * i].edited_fingerprint) == (edited == text)
        assert rows[3 * i].likeness == (None if i == 4 else pytest.approx(rows[3 * i].near_edited))
    assert rows[15].fingerprint == rows[18].fingerprint


@pytest.mark.parametrize("block_chars", [scoring.BLOCK_CHARS, 5])
def test_backoff_scores_match_direct_counts(spark, monkeypatch, block_chars):
    monkeypatch.setattr(scoring, "BLOCK_CHARS", block_chars)
    texts = ["a b a b c", "a b d", None, "", "c c c", "!", "a b a b c", "d a b a", "c", "a b a b c c c c"]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], DOCS)
    words = [["", *re.findall(r"\w+", t or "")] for t in texts]
    single, pairs, triples = (Counter(g for w in words for g in zip(*[w[i:] for i in range(n)], strict=False)) for n in (1, 2, 3))
    starts = Counter(w for own in words for w in own[:-1])
    total = sum(len(own) - 1 for own in words)

    def score(own, i):
        first, last = own[i - 1], own[i]
        by_pair = pairs[first, last] / starts[first] if pairs[first, last] > 1 else 0.4 * single[last,] / total
        if i == 1:
            return by_pair
        triple = triples[own[i - 2], first, last]
        return triple / pairs[own[i - 2], first] if triple > 1 else 0.4 * by_pair

    found = {r.doc_id: r for r in scoring.backoff_scores(docs).collect()}
    assert sorted(found) == list(range(len(texts)))
    for i, own in enumerate(words):
        logs = [math.log(score(own, at)) for at in range(1, len(own))]
        assert found[i].n_words == len(logs)
        assert found[i].score == (pytest.approx(sum(logs) / len(logs)) if logs else None)
