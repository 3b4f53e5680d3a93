"""Training, evaluation, saving and scoring jobs: held-out quality, round trips and brute-force metrics."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from qalam.operators import models as mo
from qalam.plans import model_jobs as mj
from tests.oracle import assert_matches


def _accuracy(rows) -> float:
    return sum(1 for r in rows if r.prediction == r.label) / len(rows)


def test_compare_models_beats_majority_class_on_validation(spark, sf001):
    table = mj.train_compare_models(spark, sf001).collect()
    assert sorted(r.model for r in table) == sorted(mo.MODEL_NAMES)
    for r in table:
        assert 0.0 <= r.accuracy <= 1.0 and 0.0 <= r.f1_score <= 1.0
        assert 0.75 <= r.auc <= 1.0
        assert r.train_time_sec > 0
    labels = [r.label for r in mj.workspace(spark, sf001).feature_table().where("set = 'validation'").collect()]
    majority = max(labels.count(0), labels.count(1)) / len(labels)
    assert max(r.accuracy for r in table) > majority


@pytest.mark.parametrize("job,name", [(mj.train_logistic, "LogisticRegression"), (mj.train_linear_svm, "LinearSVM"),
                                      (mj.train_gbt, "GBT"), (mj.train_random_forest, "RandomForest")])
def test_validation_scores_agree_with_predictions(spark, sf001, job, name):
    rows = job(spark, sf001).collect()
    ws = mj.workspace(spark, sf001)
    validation = {r.row_id: r.label for r in ws.feature_table().where("set = 'validation'").collect()}
    assert {r.row_id: r.label for r in rows} == validation
    cut = 0.0 if name in mo.MARGIN_MODELS else 0.5
    for r in rows:
        assert r.prediction == (1.0 if r.score > cut else 0.0)
        if name not in mo.MARGIN_MODELS:
            assert 0.0 <= r.score <= 1.0


def test_evaluate_on_test_matches_brute_force_accuracy(spark, sf001):
    ws = mj.workspace(spark, sf001)
    table = {r.model: r for r in mj.evaluate_on_test(spark, sf001).collect()}
    assert sorted(table) == sorted(mo.MODEL_NAMES)
    for name in mo.MODEL_NAMES:
        rows = ws.scores(name, "test").collect()
        # The report rounds metrics to four decimals.
        assert table[name].accuracy == pytest.approx(_accuracy(rows), abs=5e-5)
        pos = [r.score for r in rows if r.label == 1]
        neg = [r.score for r in rows if r.label == 0]
        if pos and neg:
            wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
            assert table[name].auc == pytest.approx(wins / (len(pos) * len(neg)), abs=5e-5)


def test_train_by_name_overrides_and_unknown_names(spark, sf001):
    with pytest.raises(ValueError):
        mj.train_by_name(spark, sf001, "NoSuchModel")
    rows = mj.train_by_name(spark, sf001, "LogisticRegression", {"maxIter": 5}).collect()
    assert rows and all(0.0 <= r.score <= 1.0 for r in rows)
    model, _ = mj.workspace(spark, sf001).fitted("LogisticRegression", {"maxIter": 5})
    assert model.getOrDefault("maxIter") == 5
    assert model.getOrDefault("regParam") == 0.0


def test_saved_detector_scores_identically(spark, sf001):
    rows = mj.save_detector(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.score_saved == r.score_loaded
        assert r.prediction_loaded == (1.0 if r.score_loaded > 0.5 else 0.0)


def test_batch_scores_cover_every_nonblank_row(spark, sf001, odd):
    for base in (sf001, odd):
        scores = mj.batch_score_corpus(spark, base)
        assert_matches(scores.select("row_id", "label"), mj.BATCH_SCORE_ROWS_SQL, base)
        assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
        assert scores.where(F.col("prediction") != F.when(F.col("score") > 0.5, 1.0).otherwise(0.0)).count() == 0


def test_feature_importance_shares(spark, sf001):
    rows = {r.feature: r.importance for r in mj.feature_importance(spark, sf001).collect()}
    assert set(rows) == {"f1_total_chars", "f24_unique_punct_ratio"}
    assert all(0.0 <= v <= 1.0 for v in rows.values())
    assert sum(rows.values()) <= 1.0 + 1e-9


def test_model_roc_curves_run_from_origin_to_one(spark, sf001):
    curves = mj.model_roc_curves(spark, sf001).collect()
    by_model = {}
    for r in curves:
        by_model.setdefault(r.model, []).append(r)
    assert set(by_model) == {"LogisticRegression", "GBT"}
    for pts in by_model.values():
        pts.sort(key=lambda r: r.point)
        assert (pts[0].fpr, pts[0].tpr) == (0.0, 0.0)
        assert (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)
        assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(pts, pts[1:]))


def test_changed_tables_give_a_new_workspace(spark, odd, tmp_path):
    for name in ("corpus_rows", "stopwords"):
        shutil.copyfile(f"{odd}/{name}.parquet", tmp_path / f"{name}.parquet")
    first = mj.workspace(spark, str(tmp_path))
    assert mj.workspace(spark, str(tmp_path)) is first
    shutil.copyfile(f"{odd}/stopwords.parquet", tmp_path / "corpus_rows.parquet")
    assert mj.workspace(spark, str(tmp_path)) is not first


def test_other_fits_go_on_while_the_detector_is_fitted(spark, sf001, monkeypatch):
    ws = mj.Workspace(spark, sf001)

    def fitted(name):
        with ThreadPoolExecutor(1) as pool:
            raise InterruptedError(pool.submit(ws.lock.acquire, timeout=5).result())

    monkeypatch.setattr(ws, "fitted", fitted)
    with pytest.raises(InterruptedError, match="True"):
        ws.detector_path()


def test_large_training_tables_are_dealt_evenly(spark, monkeypatch):
    monkeypatch.setattr(mo, "ROWS_PER_TASK", 100)
    sizes = lambda df: df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert max(sizes(mo.dealt_for_fit(spark.range(0, 5000, 1, 2)))) <= 110
    assert sizes(mo.dealt_for_fit(spark.range(0, 100, 1, 2))) == [50, 50]
