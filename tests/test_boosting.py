"""Boosted trees on sparse features give the trees of MLlib's classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from qalam.operators import boosting as bo
from qalam.operators import models as mo
from qalam.plans import model_jobs as mj


def _table(spark, count: int = 400):
    """Made-up rows: mostly zeros, some negative values, every tenth vector dense, labels that follow two features."""
    drawn = np.random.default_rng(5)
    values = np.where(drawn.random((count, 12)) < 0.4, drawn.normal(size=(count, 12)), 0.0)
    values[:, 0] = drawn.random(count)
    labels = (values[:, 0] + values[:, 3] + drawn.normal(scale=0.3, size=count) > 0.5).astype(int)
    vectors = [Vectors.dense(v) if i % 10 == 0 else Vectors.sparse(12, np.flatnonzero(v).tolist(), v[v != 0].tolist()) for i, v in enumerate(values)]
    rows = [(i, int(label), vector) for i, (label, vector) in enumerate(zip(labels, vectors, strict=True))]
    return spark.createDataFrame(rows, ["id", "label", "features"])


def _scores(model, rows) -> list[float]:
    return [r[0] for r in model.transform(rows).orderBy("id").select(vector_to_array("probability")[1]).collect()]


def test_trees_equal_those_of_mllib(spark, monkeypatch, tmp_path):
    rows = _table(spark).repartition(3)
    settings = {"maxIter": 4, "maxDepth": 3, "stepSize": 0.1, "seed": 42}
    expected = GBTClassifier(**settings).fit(rows)
    monkeypatch.setattr(bo, "SMALL_TABLE", 0)
    model = mo.make_classifier("GBT", settings).fit(rows)
    assert isinstance(model, bo.BoostedTreesModel)
    assert _scores(model, rows) == pytest.approx(_scores(expected, rows), abs=1e-9)
    assert model.featureImportances.toArray() == pytest.approx(expected.featureImportances.toArray(), abs=1e-9)
    model.write().save(str(tmp_path / "trees"))
    assert _scores(bo.BoostedTreesModel.load(str(tmp_path / "trees")), rows) == _scores(model, rows)


def test_other_settings_go_to_mllib():
    assert isinstance(mo.make_classifier("GBT", {"subsamplingRate": 0.5}), GBTClassifier)


def test_detector_of_a_large_table_is_saved_and_scores_alike(spark, sf001, monkeypatch):
    monkeypatch.setattr(bo, "SMALL_TABLE", 0)
    monkeypatch.setitem(mo.DEFAULTS, "GBT", (bo.BoostedTrees, {"maxIter": 2, "maxDepth": 3}))
    ws = mj.Workspace(spark, sf001)
    monkeypatch.setattr(mj, "workspace", lambda *_: ws)
    rows = mj.save_detector(spark, sf001).collect()
    assert isinstance(ws.fitted("GBT")[0], bo.BoostedTreesModel)
    assert rows and all(r.score_saved == r.score_loaded for r in rows)


def test_only_features_that_split_a_node_are_looked_at(monkeypatch):
    bins = bo.Bins({f: np.array([0.5]) for f in range(4)}, 4)
    rows = pa.record_batch({"label": pa.array([0, 1]), "indices": pa.array([[0, 1, 3], [2, 3]], pa.list_(pa.int32())), "values": pa.array([[1.0, 1.0, 0.2], [1.0, 1.0]])})
    root = (3, int(bins.first[3]), 1, 0.0, 0.0, 2)
    leaf = (-1, 0.0, 0, 0.0, 0.0, 1)
    seen, walk = [], bo.walk
    monkeypatch.setattr(bo, "walk", lambda trees, rows, features, *rest: seen.extend(features) or walk(trees, rows, features, *rest))
    sums = list(bo.level_sums(bins, [], [root, leaf, leaf], [1, 2], 0.1)(bo.pack(bins)(iter([rows]))))
    assert set(seen) == {3}
    counts = {n: sum(np.frombuffer(s["counts"][0].as_buffer(), np.int64).sum() for s in sums if s["node"][0].as_py() == n) for n in (1, 2)}
    assert counts == {1: 3, 2: 2}
