"""Stemming, word hashing and IDF jobs checked against brute-force versions of the same rules."""

from __future__ import annotations

import math
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from pyspark.ml.feature import HashingTF, IDF

from qalam.functions import hashing as hx
from qalam.functions import isri
from qalam.functions import text as tx
from qalam.functions.isri import isri_stem, stem_words
from qalam.operators import corpus as co
from qalam.plans import model_jobs as mj
from qalam.plans import text_jobs as tj
from qalam.sources import tables


def test_words_left_whole_and_stemmed():
    stems = {"يمكن": "يمكن", "كانت": "كانت", "عليها": "عليها", "والتي": "والتي", "الدراسة": "درس", "المكتبات": "كتب"}
    assert {word: isri_stem(word) for word in stems} == stems


def test_text_of_stop_words_only_has_one_empty_word(spark):
    texts = spark.createDataFrame([(1, "في من"), (2, "في كتاب"), (3, "")], "row_id long, abstract_text string")
    stop = spark.createDataFrame([("في",), ("من",), (None,)], "word string")
    words = {r.row_id: r.words for r in co.with_clean_words(texts, stop).collect()}
    assert words == {1: [""], 2: ["كتاب"], 3: [""]}


def test_separator_before_a_final_line_end(spark):
    for end in "\x85\u2028\u2029":
        text = spark.createDataFrame([(f"a {end}",)], "t string")
        assert text.select(tx.ascii_tokenize("t")).first()[0] == ["a", end]


def test_isri_short_words_unchanged_and_stems_shrink():
    for w in ["", "ب", "من", "كتب"]:
        assert isri_stem(w) == w
    for w in ["المكتبات", "يكتبون", "والمعلمين", "استخدام", "مدرسة", "بالكتاب"]:
        stem = isri_stem(w)
        assert 0 < len(stem) <= len(w)
        assert isri_stem(w) == stem
    assert stem_words(None) is None
    assert stem_words("") == ""
    assert stem_words("من  كتب").split(" ") == ["من", "", "كتب"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stem_corpus_matches_per_word_stemming(spark, folder, sf0001, odd):
    base = sf0001 if folder == "sf0.001" else odd
    rows = tj.stem_corpus(spark, base).collect()
    assert rows
    for r in rows:
        assert r.text_stem == stem_words(r.text_nostop)
        assert len(r.text_stem.split(" ")) == len(r.text_nostop.split(" "))
    nostop = {r.row_id: r.text_nostop for r in tj.remove_stopwords(spark, base).collect()}
    assert nostop == {r.row_id: r.text_nostop for r in rows}


def test_preprocess_is_stemmed_stop_filtered_text(spark, sf0001):
    stemmed = {r.row_id: r.text_stem for r in tj.stem_corpus(spark, sf0001).collect()}
    clean = {r.row_id: r.abstract_text_clean for r in tj.preprocess_text(spark, sf0001).collect()}
    assert clean == stemmed


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hashed_term_counts_match_hashing_tf(spark, folder, sf0001, odd):
    base = sf0001 if folder == "sf0.001" else odd
    got: dict[int, dict[int, int]] = {}
    for r in mj.hashed_term_counts(spark, base).collect():
        got.setdefault(r.row_id, {})[r.bucket] = r["count"]
    corpus = tables.corpus_rows(spark, base).select("row_id", "abstract_text")
    words = co.with_clean_words(corpus, tables.stopwords(spark, base), out_col="words")
    bucket = cache(HashingTF(numFeatures=hx.NUM_BUCKETS).indexOf)
    want = {r.row_id: dict(Counter(map(bucket, r.words))) for r in words.collect()}
    assert got == want


def test_idf_weights_match_mllib_idf_on_training_documents(spark, sf001):
    got = {r.bucket: (r.doc_freq, r.idf) for r in mj.idf_weights(spark, sf001).collect()}
    assert sorted(got) == list(range(hx.NUM_BUCKETS))
    corpus = tables.corpus_rows(spark, sf001).select("row_id", "parent_id", "abstract_text")
    train = co.with_split(co.documents(corpus)).where("set = 'train'").select("row_id", "abstract_text")
    words = co.with_clean_words(train, tables.stopwords(spark, sf001), out_col="words")
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=hx.NUM_BUCKETS).transform(words)
    model = IDF(inputCol="tf", minDocFreq=0).fit(tf)
    n = model.numDocs
    assert n == train.count()
    doc_freq, weights = list(model.docFreq), model.idf.toArray()
    for bucket in range(hx.NUM_BUCKETS):
        df, idf = got[bucket]
        assert df == doc_freq[bucket]
        assert idf == pytest.approx(math.log((n + 1) / (df + 1)))
        assert idf == pytest.approx(weights[bucket])


def test_feature_idf_is_fitted_on_training_rows_only(spark, sf001):
    ws = mj.workspace(spark, sf001)
    idf_model = ws.feature_model().stages[-2]
    assert idf_model.numDocs == ws.text_table().where("set = 'train'").count()
    assert idf_model.numDocs < ws.text_table().count()
    table = mj.featurize_corpus(spark, sf001)
    docs = ws.documents().select("row_id")
    assert table.select("row_id").exceptAll(docs).count() == 0
    assert docs.exceptAll(table.select("row_id")).count() == ws.dropped_rows
    for r in table.limit(20).collect():
        assert r.features.size == hx.NUM_BUCKETS + 2
        assert r.features[0] == r.f1_total_chars
        assert r.features[1] == pytest.approx(r.f24_unique_punct_ratio)


def test_normalizing_takes_one_pass_and_gives_what_its_steps_give(spark):
    texts = [(f"كتا{chr(i)}ب {chr(i)} ة",) for i in (*range(1, 0x3100), 0xFEFF, 0x1F600)]
    steps = tx.collapse_whitespace(tx.filter_script(tx.fold_letters(tx.strip_diacritics("text"))))
    assert str(tx.normalize_arabic("text")).count("regexp_replace") == 1
    found = spark.createDataFrame([*texts, (None,), ("",), ("  ",)], "text string").select(steps.alias("steps"), tx.normalize_arabic("text").alias("once"))
    assert found.where("not steps <=> once").count() == 0


def test_a_repeated_word_is_stemmed_once_per_batch(monkeypatch):
    stemmed = []
    monkeypatch.setattr(isri, "isri_stem", lambda word: stemmed.append(word) or word[:2])
    texts = pa.array(["كتاب  قلم كتاب", None, "", "قلم"])
    assert isri._stem_text_udf.func(texts).to_pylist() == ["كت  قل كت", None, "", "قل"]
    assert sorted(stemmed) == sorted(["كتاب", "", "قلم"])
