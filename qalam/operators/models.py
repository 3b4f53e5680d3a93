"""Classifiers that tell human (label 1) from machine (label 0) text, and their scores.

Four classifiers are available by name with fixed default settings: two of
MLlib's, and two kinds of trees that work on sparse features.
A score is P(label 1) for the probability models and the signed margin for
label 1 for the linear SVM; the prediction is derived from the score (above
0.5, or above 0 for the margin), so scores and predictions always agree.
"""

from __future__ import annotations

import math
import time

from pyspark.ml.classification import (
    GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalam.operators.boosting import BoostedTrees
from qalam.operators.features import FEATURES_COL
from qalam.operators.forest import SparseForest

# Default settings of each classifier, by name.
DEFAULTS: dict[str, tuple[type, dict]] = {
    "LogisticRegression": (LogisticRegression, {"maxIter": 50, "regParam": 0.01}),
    "RandomForest": (SparseForest, {"numTrees": 100, "maxDepth": 10, "seed": 42}),
    "LinearSVM": (LinearSVC, {"maxIter": 20, "regParam": 0.1}),
    "GBT": (BoostedTrees, {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1, "seed": 42}),
}
MODEL_NAMES = tuple(DEFAULTS)
MARGIN_MODELS = ("LinearSVM",)
MLLIB_TREES = {BoostedTrees: GBTClassifier, SparseForest: RandomForestClassifier}

# A tree fit holds a 4-byte bin for every feature of a row, 40 KB a row, and reads them up to three times for each level of a tree.
ROWS_PER_TASK = 8_000


def make_classifier(name: str, overrides: dict | None = None, label_col: str = "label",
                    features_col: str = FEATURES_COL):
    """A classifier by name; a non-empty ``overrides`` replaces the default settings entirely."""
    if name not in DEFAULTS:
        raise ValueError(f"unknown model name {name!r}; known: {', '.join(MODEL_NAMES)}")
    cls, defaults = DEFAULTS[name]
    params = dict(overrides) if overrides else dict(defaults)
    if cls in MLLIB_TREES and not all(cls().hasParam(p) for p in params):
        # MLlib's trees know more settings, such as subsampling, but unpack every feature of a row.
        cls = MLLIB_TREES[cls]
    return cls(labelCol=label_col, featuresCol=features_col, **params)


def dealt_for_fit(train: DataFrame, classifier=None) -> DataFrame:
    """Training rows dealt evenly over tasks of at most ROWS_PER_TASK rows; a table that fits one task stays as it is.

    Hashed texts are small on disk, so a scan packs far more of them into a
    task than it can hold once a fit has unpacked them.  Trees on sparse features
    pack and deal their rows themselves.
    """
    if isinstance(classifier, tuple(MLLIB_TREES)):
        return train
    rows = train.count()
    if rows <= ROWS_PER_TASK:
        return train
    tasks = max(math.ceil(rows / ROWS_PER_TASK), train.sparkSession.sparkContext.defaultParallelism)
    return train.repartition(tasks)


def fit_timed(estimator, train: DataFrame):
    """Fit and return (model, wall seconds)."""
    start = time.perf_counter()
    model = estimator.fit(train)
    return model, time.perf_counter() - start


def score_column(name: str) -> Column:
    """P(label 1), or the label-1 margin for a margin model, from a scored frame."""
    source = "rawPrediction" if name in MARGIN_MODELS else "probability"
    return vector_to_array(F.col(source))[1]


def scored(model, name: str, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus score and the prediction derived from it."""
    cut = 0.0 if name in MARGIN_MODELS else 0.5
    out = model.transform(df).select(*keep, score_column(name).cast("double").alias("score"))
    return out.withColumn("prediction", F.when(F.col("score") > F.lit(cut), 1.0).otherwise(0.0))
