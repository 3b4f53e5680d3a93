"""Hard negatives against a comparison of every anchor with every row, on vectors made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from qalam.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, slice string"


def brute_force(rows, anchors):
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label, _ in rows
             if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    product = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1], strict=False))
    out = []
    for a in filter(anchors, whole):
        ranked = sorted((-product(a, b), b) for b in whole if b != a)
        for score, p in [x for x in ranked if whole[x[1]][0] == whole[a][0]][:5]:
            fits = [(s, n) for s, n in ranked if whole[n][0] != whole[a][0] and -80 * score <= -100 * s <= -100 * score][:5]
            out += [(a, p, rank, n, -score, -s) for rank, (s, n) in enumerate(fits, 1)]
    return sorted(out)


def made_up_rows(scale=1.0):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(9, 7))
    rows = [(i, (scale * (centres[i % 9] + rng.normal(0, 0.4, 7))).tolist(), int(rng.integers(0, 4)), "x") for i in range(700)]
    rows += [(1000 + i, rows[3][1], i % 3, None) for i in range(60)]
    return rows + [(2000, None, 1, "x"), (2010, [1.0, None], 1, "x"), (2020, [float("nan")] * 7, 1, "x"), (2030, [0.0] * 7, 2, "x"),
                   (2040, [1.0, 2.0], 1, "x"), (2050, rows[3][1], None, "x"), (2060, [float("inf")] * 7, 1, "x"), (2070, [0.5] * 7, 77, "x")]


@pytest.mark.parametrize(("scale", "slices"), [(1.0, 1), (1.0, 5), (1e5, 3)])
def test_matches_brute_force(spark, monkeypatch, scale, slices):
    monkeypatch.setattr(negatives, "slice_count", lambda rows: slices)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 40)
    rows = made_up_rows(scale)
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, lambda i: i % 10 == 0)


def test_search_leaves_out_cells_that_cannot_matter():
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 300, (8, 10))
    points = np.floor(centres[rng.integers(0, 8, 4000)] + rng.normal(0, 10, (4000, 10))).astype(np.int64)
    books = (negatives.fit_codebook(points[:, :5].astype(float), rng), negatives.fit_codebook(points[:, 5:].astype(float), rng))
    index = negatives.CellIndex(np.arange(4000), np.zeros(4000, np.int64), points, books, np.linalg.norm(points, axis=1).max())
    seen = []
    best = negatives.Best(5)
    negatives.search(index, points[0], lambda rows: seen.append(rows.stop - rows.start) or np.ones(rows.stop - rows.start, bool), [best])
    assert sorted(best.scores)[::-1] == sorted(points @ points[0])[::-1][:5]
    assert sum(seen) < 2000


def test_repeated_and_missing_rows(spark):
    rows = spark.createDataFrame([(0, [1.0, 1.0], 1, "x"), (0, [1.0, 1.0], 1, "x"), (1, [1.0, 1.0], 1, "x"), (2, [0.9, 1.0], 2, "x")], SCHEMA)
    assert [tuple(r) for r in negatives.hard_negatives(rows, F.col("id") == 0).collect()] == [(0, 1, 1, 2, 131072, 124416)]
    assert negatives.hard_negatives(rows.limit(0), F.col("id") == 0).count() == 0
