"""Corpus, text and profile jobs against their reference SQL, plus laws the SQL cannot state."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from qalam.plans import corpus_jobs as cj
from qalam.plans import profile_jobs as pj
from qalam.plans import text_jobs as tj
from tests.conftest import data_root
from tests.oracle import assert_matches, duck

ORACLE_JOBS = [
    (cj.dedup_corpus, cj.DEDUP_CORPUS_SQL),
    (cj.split_dataset, cj.SPLIT_DATASET_SQL),
    (cj.stage_row_counts, cj.STAGE_ROW_COUNTS_SQL),
    (cj.preview_rows, cj.PREVIEW_ROWS_SQL),
    (cj.generator_coverage, cj.GENERATOR_COVERAGE_SQL),
    (cj.conflicting_label_texts, cj.CONFLICTING_LABEL_TEXTS_SQL),
    (cj.split_leakage, cj.SPLIT_LEAKAGE_SQL),
    (cj.ingest_wide_abstracts, cj.INGEST_WIDE_ABSTRACTS_SQL),
    (tj.strip_diacritics, tj.STRIP_DIACRITICS_SQL),
    (tj.fold_letters, tj.FOLD_LETTERS_SQL),
    (tj.normalize_arabic_text, tj.NORMALIZE_ARABIC_TEXT_SQL),
    (tj.remove_stopwords, tj.REMOVE_STOPWORDS_SQL),
    (tj.stylometric_features, tj.STYLOMETRIC_FEATURES_SQL),
    (pj.label_counts, pj.LABEL_COUNTS_SQL),
    (pj.class_distribution, pj.CLASS_DISTRIBUTION_SQL),
    (pj.source_distribution, pj.SOURCE_DISTRIBUTION_SQL),
    (pj.null_profile, pj.NULL_PROFILE_SQL),
    (pj.duplicate_count, pj.DUPLICATE_COUNT_SQL),
    (pj.length_stats, pj.LENGTH_STATS_SQL),
    (pj.ttr_by_label, pj.TTR_BY_LABEL_SQL),
    (pj.ttr_histogram, pj.TTR_HISTOGRAM_SQL),
    (pj.style_by_label, pj.STYLE_BY_LABEL_SQL),
    (pj.generator_style_profile, pj.GENERATOR_STYLE_PROFILE_SQL),
    (pj.word_frequencies, pj.WORD_FREQUENCIES_SQL),
    (pj.vocabulary_hapax, pj.VOCABULARY_HAPAX_SQL),
    (pj.top_words, pj.TOP_WORDS_SQL),
    (pj.ranked_vocabulary, pj.RANKED_VOCABULARY_SQL),
    (pj.top_words_by_label, pj.TOP_WORDS_BY_LABEL_SQL),
    (pj.length_distribution, pj.LENGTH_DISTRIBUTION_SQL),
    (cj.storage_audit, cj.STORAGE_AUDIT_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_JOBS, ids=[j.__name__ for j, _ in ORACLE_JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder, sf001, odd):
    base = sf001 if folder == "sf0.01" else odd
    df = job(spark, base)
    if job is cj.storage_audit:
        assert df.where((F.col("files") < 1) | (F.col("bytes") <= 0)).count() == 0
        df = df.select("label", "rows")
    assert_matches(df, sql, base)


def test_dedup_is_idempotent_and_nontrivial(spark, sf001):
    corpus_count = duck(sf001).execute("SELECT count(*) FROM corpus_rows").fetchall()[0][0]
    docs = cj.dedup_corpus(spark, sf001)
    n = docs.count()
    assert 0 < n < corpus_count
    from qalam.operators.corpus import documents
    assert documents(docs).count() == n


def test_clean_corpus_laws(spark, sf001):
    stored = cj.clean_corpus_store(spark, sf001)
    stops = {r[0] for r in duck(sf001).execute("SELECT word FROM stopwords").fetchall()}
    rows = stored.select("row_id", "label", "abstract_text_clean").collect()
    assert rows and all(r.abstract_text_clean is not None for r in rows)
    assert any(r.abstract_text_clean for r in rows)
    for r in rows:
        text = r.abstract_text_clean
        assert all("؀" <= ch <= "ۿ" or ch == " " for ch in text)
        assert not any("ً" <= ch <= "ٟ" for ch in text)
        assert "  " not in text and text == text.strip(" ")
    assert {r.label for r in rows} <= {0, 1}
    docs = cj.dedup_corpus(spark, sf001).count()
    assert len(rows) == docs
    assert stops


def test_export_jsonl_round_trip(spark, sf001):
    back = cj.export_jsonl_shards(spark, sf001)
    n = back.count()
    assert n > 0
    assert back.select("row_id").distinct().count() == n
    docs = cj.dedup_corpus(spark, sf001)
    from qalam.operators.corpus import with_split
    test_docs = with_split(docs).where("set = 'test'").select("row_id", "abstract_text", F.col("label").cast("int"))
    assert back.select("row_id", "abstract_text", "label").exceptAll(test_docs).count() == 0
    assert test_docs.exceptAll(back.select("row_id", "abstract_text", "label")).count() == 0


def test_tokenize_text_rules(spark):
    from qalam.functions.text import ascii_tokenize
    cases = [("", [""]), ("a  b", ["a", "", "b"]), (" a ", ["", "a"]), ("  \t", []),
             (None, [""]), ("A B", ["a b"]), ("X Y\n", ["x", "y"])]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r.i: r.tok for r in df.select("i", ascii_tokenize("t").alias("tok")).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_approx_counts_within_two_percent(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(
        "SELECT source_split, count(DISTINCT abstract_text) FROM corpus_rows GROUP BY 1").fetchall())
    for r in pj.approx_distinct_texts(spark, sf001).collect():
        assert abs(r.distinct_texts - exact[r.source_split]) <= 0.02 * exact[r.source_split]
    vocab = {r.label: r.vocabulary for r in pj.approx_vocabulary_size(spark, sf001).collect()}
    words = pj.word_frequencies  # exact per-label vocabulary from the exploded clean words
    docs = pj.clean_word_docs(spark, sf001)
    exact_v = {r.label: r.n for r in docs.select("label", F.explode("words").alias("w"))
               .where("w <> ''").groupBy("label").agg(F.count_distinct("w").alias("n")).collect()}
    assert words is not None
    for label, n in exact_v.items():
        assert abs(vocab[label] - n) <= 0.02 * n


def test_length_density_integrates_to_one(spark, sf001):
    dens = pj.length_density(spark, sf001).orderBy("label", "point").collect()
    by_label = {}
    for r in dens:
        by_label.setdefault(r.label, []).append((r.x, r.density))
    assert by_label
    for pts in by_label.values():
        assert len(pts) == 200
        area = sum((x2 - x1) * (d1 + d2) / 2 for (x1, d1), (x2, d2) in zip(pts, pts[1:]))
        assert 0.95 < area < 1.01


def _report_from_jobs(spark, base, top_k=20):
    """The report stacked from the individual jobs, each reading the tables itself."""
    from functools import reduce

    from pyspark.sql import DataFrame

    from qalam.operators import profile as pr
    from qalam.plans import report_jobs as rj
    sections = [
        rj._rows(cj.stage_row_counts(spark, base), "stage_rows", "@stage", None, "@rows"),
        rj._rows(pj.label_counts(spark, base), "label_rows", "@class_name", "@label", "@rows"),
        rj._rows(pj.class_distribution(spark, base), "class_share_pct", "@generated_by", "@label",
                 "@percentage"),
        rj._rows(pr.with_share_of_total(pj.source_distribution(spark, base), "rows", "percentage"),
                 "split_share_pct", "@source_split", None, "@percentage"),
        rj._melt(pj.null_profile(spark, base), "nulls",
                 ["row_id", "parent_id", "abstract_text", "source_split", "generated_by", "label"]),
        rj._melt(pj.duplicate_count(spark, base), "duplicates", ["rows", "distinct_texts", "duplicates"]),
        rj._melt(pj.length_stats(spark, base), "raw_length",
                 ["avg_chars", "std_chars", "min_chars", "max_chars", "avg_words"], label="label"),
        rj._rows(pj.ttr_by_label(spark, base), "mean_ttr", "mean_ttr", "@label", "@mean_ttr"),
        rj._melt(pj.vocabulary_hapax(spark, base), "vocabulary", ["vocabulary", "hapax", "hapax_pct"]),
        rj._rows(pj.top_words_by_label(spark, base, top_k), "top_words", "@word", "@label", "@count"),
    ]
    return reduce(DataFrame.unionByName, sections).select(*rj.REPORT_COLS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_equals_its_sections_computed_one_by_one(spark, folder):
    from qalam.plans import report_jobs as rj
    base = os.path.join(data_root(), folder)
    got = sorted(rj.corpus_eda_report(spark, base).collect(), key=repr)
    want = sorted(_report_from_jobs(spark, base).collect(), key=repr)
    assert len(got) == len(want)
    assert got == want


def test_split_tables_merge_whatever_their_columns(spark):
    title = spark.createDataFrame([(1, 7, "human", None, "x")],
                                  "row_id long, abstract_id long, original_abstract string, allam_generated_abstract string, jais_generated_abstract string")
    polish = spark.createDataFrame([("y", None, 7, 2)], "openai_generated_abstract string, original_abstract string, abstract_id long, row_id long")
    rows = cj.store_merged_splits(spark, {"from_title": title, "by_polishing": polish}).collect()
    found = {(r.wide_row_id, r.generated_by): (r.abstract_id, r.abstract_text, r.source_split, r.label) for r in rows}
    assert len(rows) == 4 and found == {
        (1, "human"): (7, "human", "from_title", 1), (1, "jais"): (7, "x", "from_title", 0),
        (2, "human"): (7, None, "by_polishing", 1), (2, "openai"): (7, "y", "by_polishing", 0)}
