"""Resampling: how far ranking quality moves when the texts behind it are drawn anew.

Rows of one cluster (say, all texts of an abstract) are drawn together.  Each
cluster is drawn a Poisson number of times with mean 1, which a hash of the
cluster and the draw decides, so tasks agree on a draw without exchanging it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DRAWS = 1_000
ROWS_PER_RANGE = 4_000
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def times_drawn(clusters: np.ndarray, draws: int) -> np.ndarray:
    """How often each cluster (a whole number) is in each draw."""
    mixed = clusters.astype(np.int64).view(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(factor)
    return np.searchsorted(_POISSON, (mixed >> np.uint64(11)) / float(1 << 53), side="right").astype(float)


def _in_ranges(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with a score range and a part of it, about ROWS_PER_RANGE rows each.

    A score that many rows share has a range of its own, and only such a range
    is cut into several parts.
    """
    count = rows.count()
    probs = [i * ROWS_PER_RANGE / count for i in range(1, -(-count // ROWS_PER_RANGE))]
    found = rows.agg(F.percentile_approx("score", probs, 4 * len(probs))).first()[0] if probs else []
    cuts: list[float] = []
    for cut in sorted(set(found)):
        if not cuts or cut > cuts[-1]:
            cuts += [cut, math.nextafter(cut, math.inf)]
    if not cuts:
        return rows.withColumn("range", F.lit(0)).withColumn("part", F.lit(0))
    placed = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="score", outputCol="range").transform(rows).withColumn("range", F.col("range").cast("int"))
    parts = F.when(F.col("range") % 2 == 1, F.ceil(F.count("*") / ROWS_PER_RANGE)).otherwise(1)
    sizes = placed.groupBy(*keys, "range").agg(parts.alias("parts"))
    return placed.join(sizes, [*keys, "range"]).withColumn("part", F.pmod(F.xxhash64("cluster"), F.col("parts")).cast("int"))


def resampled_auc(rows: DataFrame, keys: list[str], draws: int = DRAWS) -> DataFrame:
    """Exact ROC AUC of every draw: keys, draw, auc.

    ``rows`` has the columns ``keys``, ``cluster`` (a whole number), ``label`` (0
    or 1) and ``score``.  Equal scores count half.  A draw without one of the
    labels has a null AUC.
    """
    rows = _in_ranges(rows.select(*keys, "cluster", F.col("label").cast("int").alias("label"), F.col("score").cast("double").alias("score")), keys)

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("score", ascending=False)
        drawn, label, score = times_drawn(group["cluster"].to_numpy(), draws), group["label"].to_numpy()[:, None], group["score"].to_numpy()
        starts = np.flatnonzero(np.insert(score[1:] != score[:-1], 0, True))
        positives, negatives = (np.add.reduceat(drawn * (label == value), starts) for value in (1, 0))
        # Pairs ranked rightly, beyond the half that chance gives; none where all scores are equal.
        won = (negatives * (np.cumsum(positives, axis=0) - positives / 2)).sum(axis=0)
        positives, negatives = positives.sum(axis=0), negatives.sum(axis=0)
        return group[[*keys, "range"]][:1].assign(positives=[positives], negatives=[negatives], ahead=[won - positives * negatives / 2])

    sums = ["positives", "negatives", "ahead"]
    schema = T.StructType([rows.schema[c] for c in [*keys, "range"]] + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in sums])
    parts = rows.groupBy(*keys, "range", "part").applyInPandas(add_up, schema)
    each = parts.select(*keys, "range", F.posexplode(F.arrays_zip(*sums)).alias("draw", "sum")) \
        .groupBy(*keys, "draw", "range").agg(*[F.sum(f"sum.{c}").alias(c) for c in sums])
    higher = Window.partitionBy(*keys, "draw").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    above = F.coalesce(F.sum("positives").over(higher), F.lit(0.0))
    won = F.col("ahead") + F.col("negatives") * (above + F.col("positives") / 2)
    return each.withColumn("won", won).groupBy(*keys, "draw").agg(F.try_divide(F.sum("won"), F.sum("positives") * F.sum("negatives")).alias("auc"))
