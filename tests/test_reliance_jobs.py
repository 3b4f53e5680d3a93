"""Intervals, thresholds, calibration and the joint verdict, against direct computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from qalam.operators import resampling
from qalam.plans import reliance_jobs as rj
from tests.oracle import assert_matches, duck


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def auc(score, label, weight):
    order = np.argsort(-score, kind="stable")
    starts = np.flatnonzero(np.insert(np.diff(score[order]) != 0, 0, True))
    up, down = (np.add.reduceat((weight * (label == v))[order], starts) for v in (1, 0))
    return (down * (np.cumsum(up) - up / 2)).sum() / (up.sum() * down.sum()) if up.sum() * down.sum() else np.nan


def test_intervals_match_direct_resampling(spark, sf001):
    rows = duck(sf001).execute("""SELECT eval_set, model, parent_id, p.label, score FROM predictions p JOIN corpus_rows USING (row_id)""").fetchdf()
    rng = np.random.default_rng(1)
    found = {(r.eval_set, r.model, r.versus): r for r in rj.auc_intervals(spark, sf001).collect()}
    assert len(found) == 2 * (4 + 6)
    for part, own in rows.groupby("eval_set"):
        parents = own["parent_id"].unique()
        draws = [dict(zip(*np.unique(rng.choice(parents, len(parents)), return_counts=True), strict=True)) for _ in range(1500)]
        models = {m: (g["score"].to_numpy(), g["label"].to_numpy(), g["parent_id"]) for m, g in own.groupby("model")}
        drawn = {m: np.array([auc(s, y, p.map(d).fillna(0).to_numpy()) for d in draws]) for m, (s, y, p) in models.items()}
        whole = {m: auc(s, y, np.ones(len(s))) for m, (s, y, _) in models.items()}
        for (where, model, versus), row in found.items():
            if where == part:
                values, estimate = (drawn[model], whole[model]) if versus == "none" else (drawn[model] - drawn[versus], whole[model] - whole[versus])
                assert row.estimate == pytest.approx(estimate)
                low, low_end, high, high_end = np.nanpercentile(values, [0.5, 6, 94, 99.5])
                assert low - 1e-9 <= row.low <= low_end + 1e-9 and high - 1e-9 <= row.high <= high_end + 1e-9, row


def test_ranges_and_parts_do_not_change_a_draw(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(int(i % 37), int(rng.integers(0, 2)), float(rng.choice([0.5, round(rng.random(), 2)]))) for i in range(900)]
    table = spark.createDataFrame(rows, "cluster long, label int, score double").withColumn("model", F.lit("a"))
    whole = {r.draw: r.auc for r in resampling.resampled_auc(table, ["model"], 20).collect()}
    monkeypatch.setattr(resampling, "ROWS_PER_RANGE", 50)
    parts = {r.draw: r.auc for r in resampling.resampled_auc(table, ["model"], 20).collect()}
    cluster, label, score = map(np.array, zip(*rows, strict=True))
    drawn = resampling.times_drawn(cluster, 20)
    assert parts == pytest.approx(whole) and whole == pytest.approx({n: auc(score, label, drawn[:, n]) for n in range(20)})


def test_flag_threshold_matches_reference_sql(spark, base):
    assert_matches(rj.flag_threshold(spark, base), rj.FLAG_THRESHOLD_SQL, base)


def rising_fit(score, label):
    """Distinct scores and the best rising fit to the labels, by pooling neighbours that fall."""
    scores = sorted(set(score))
    blocks = []
    for s in scores:
        own = label[score == s]
        blocks.append([own.mean(), len(own), 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, n, i), (b, m, j) = blocks[-2:]
            blocks[-2:] = [[(a * n + b * m) / (n + m), n + m, i + j]]
    return scores, np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def test_calibrated_scores_match_direct_pooling(spark, base):
    rows = duck(base).execute("SELECT pred_id, model, eval_set, label, score FROM predictions").fetchdf()
    found = {r.pred_id: r.probability for r in rj.calibrated_scores(spark, base).collect()}
    assert sorted(found) == sorted(rows[rows.eval_set == "test"].pred_id)
    for _, own in rows.groupby("model"):
        known, test = own[own.eval_set == "validation"], own[own.eval_set == "test"]
        want = np.interp(test.score, *rising_fit(known.score.to_numpy(), known.label.to_numpy())) if len(known) else [None] * len(test)
        assert [found[i] for i in test.pred_id] == (pytest.approx(list(want), abs=1e-9) if len(known) else want)


def test_the_joint_verdict_is_no_worse_than_the_best_detector(spark, sf001):
    found = rj.combine_detectors(spark, sf001).collect()
    rows = duck(sf001).execute("SELECT * FROM predictions WHERE eval_set = 'test'").fetchdf()
    assert sorted(r.row_id for r in found) == sorted(rows.row_id.unique())
    joint = auc(*(np.array([getattr(r, c) for r in found]) for c in ("score", "label")), np.ones(len(found)))
    assert joint >= max(auc(g.score.to_numpy(), g.label.to_numpy(), np.ones(len(g))) for _, g in rows.groupby("model")) - 0.01
