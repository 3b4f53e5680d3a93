"""Evaluation jobs over stored predictions against their reference SQL, plus curve laws."""

from __future__ import annotations

import pytest

from qalam.operators import evaluation as ev


def test_roc_is_exact_with_many_score_ranges(spark):
    # Made-up scores: many ties and more distinct scores than score ranges,
    # so the running sums cross range boundaries.
    rows = [("m", "v", float(i % 2), (i * 37 % 101) / 100.0) for i in range(400)]
    rows += [("m", "v", 1.0, 0.5), ("m", "v", 0.0, 0.5), ("one", "v", 1.0, 0.3)]
    preds = spark.createDataFrame(rows, "model string, eval_set string, label double, score double")
    curve = ev.roc_curve(preds, ["model", "eval_set"], buckets=7).where("model = 'm'").orderBy("point").collect()
    pos = [s for m, _, lab, s in rows if lab == 1.0 and m == "m"]
    neg = [s for m, _, lab, s in rows if lab == 0.0 and m == "m"]
    scores = sorted({s for m, _, _, s in rows if m == "m"}, reverse=True)
    assert [r.point for r in curve] == list(range(len(scores) + 1))
    for r, s in zip(curve[1:], scores):
        assert r.threshold == s
        assert r.tpr == pytest.approx(sum(p >= s for p in pos) / len(pos))
        assert r.fpr == pytest.approx(sum(n >= s for n in neg) / len(neg))
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    auc = ev.exact_auc(preds, ["model", "eval_set"], buckets=7)
    got = {r.model: r.auc for r in auc.collect()}
    assert got["m"] == pytest.approx(wins / (len(pos) * len(neg)))
    assert got["one"] is None
