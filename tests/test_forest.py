"""Random forests on sparse features judge as MLlib's classifier does."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from qalam.operators import forest as fo
from qalam.operators import models as mo
from tests.test_boosting import _scores, _table


def test_a_single_tree_splits_by_the_feature_that_labels_follow_most(spark, monkeypatch):
    monkeypatch.setattr(fo, "SMALL_TABLE", 0)
    rows = _table(spark).repartition(3)
    model = fo.SparseForest(numTrees=1, maxDepth=1, seed=42).fit(rows)
    scores = _scores(model, rows)
    split_by = [r.features[3] for r in rows.orderBy("id").collect()]
    assert len(set(scores)) == 2
    low, high = (np.array(split_by)[np.array(scores) == s] for s in sorted(set(scores)))
    assert low.max() < high.min()


def test_forest_agrees_with_that_of_mllib(spark, monkeypatch, tmp_path):
    rows = _table(spark, 1500).repartition(3)
    settings = {"numTrees": 60, "maxDepth": 6, "seed": 42}
    expected = np.array(_scores(RandomForestClassifier(**settings).fit(rows), rows))
    monkeypatch.setattr(fo, "SMALL_TABLE", 0)
    model = mo.make_classifier("RandomForest", settings).fit(rows)
    assert isinstance(model, fo.SparseForestModel)
    scores = np.array(_scores(model, rows))
    assert np.corrcoef(scores, expected)[0, 1] > 0.97
    assert abs(scores - expected).mean() < 0.04
    model.write().save(str(tmp_path / "trees"))
    assert _scores(fo.SparseForestModel.load(str(tmp_path / "trees")), rows) == pytest.approx(scores)


def test_nodes_choose_different_features():
    chosen = fo.chosen_features(1, 2, 3, 50, 10_002, 100)
    assert chosen.shape == (50, 101)
    assert all(len(set(row)) == 101 for row in chosen.tolist())
    assert len(np.unique(chosen)) > 3000
