"""Gradient-boosted trees for sparse features, such as hashed words.

A text uses some hundred of the 10,000 word buckets, so a row is kept as the
bins of its non-zero features only, and many rows are packed into one block.
For every level of a tree, each task adds up counts and residuals per node and
bin; the sums meet by node and share of the features, where the best split is
found.  Only best splits reach the driver.  A row's margin and node follow from
the trees grown so far, so nothing is written between the levels.

Splits, leaves and loss are those of MLlib's ``GBTClassifier``: variance as
impurity, logistic loss, leaf means, and at most ``maxBins`` bins per feature.
Bins come from all rows.  Small tables are left to that classifier: it unpacks
every feature of a row, 40 KB a text, but starts fewer jobs.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasSeed, HasStepSize
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalam.session import fresh_dir

SMALL_TABLE = 8_000
BLOCK_ROWS = 1_000
SHARES = 8
LEAST_GAIN = 1e-12

# A tree is a list of nodes: feature (-1 for a leaf), threshold, left child (the right one follows it), value, gain, rows.
Node = tuple[int, float, int, float, float, int]


def sparse_parts(vector: str) -> tuple[Column, Column]:
    """Indices and values of a vector column, be its vectors sparse or dense."""
    parts = F.unwrap_udt(vector)
    dense = F.transform(parts["values"], lambda _, i: i)
    return F.coalesce(parts["indices"], dense), parts["values"]


def thresholds(counts: np.ndarray, values: np.ndarray, bins: int) -> np.ndarray:
    """Where to cut a feature, given its distinct values in order and how many rows have each."""
    middles = (values[1:] + values[:-1]) / 2
    if len(middles) < bins:
        return middles
    stride = counts.sum() / bins
    cuts, target, seen = [], stride, np.cumsum(counts)
    for before, after, middle in zip(seen[:-1], seen[1:], middles, strict=True):
        if abs(before - target) < abs(after - target):
            cuts.append(middle)
            target += stride
    return np.array(cuts)


class Bins:
    """The cuts of every feature; a cell is one bin of one feature, numbered through all features."""

    def __init__(self, cuts: dict[int, np.ndarray], features: int):
        sizes = np.array([len(cuts.get(f, ())) + 1 for f in range(features)])
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        self.feature = np.repeat(np.arange(features, dtype=np.int32), sizes)
        self.upper = np.full(self.first[-1], np.inf)
        for f, found in cuts.items():
            self.upper[self.first[f]:self.first[f] + len(found)] = found
        self.zero = self.cells(np.arange(features), np.zeros(features))

    def cells(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The cell of each value: the first one of its feature whose upper end is not below it."""
        low, high = self.first[features], self.first[features + 1] - 1
        while (low < high).any():
            middle = (low + high) // 2
            above = values > self.upper[middle]
            low, high = np.where(above & (low < high), middle + 1, low), np.where(above, high, middle)
        return low


def columns(tree: list[Node]) -> list[np.ndarray]:
    """A tree's nodes as one array per field."""
    return [np.array(field) for field in zip(*tree, strict=True)]


def walk(trees: list[list[np.ndarray]], rows: np.ndarray, features: np.ndarray, values: np.ndarray, absent: np.ndarray | None, n: int) -> list[np.ndarray]:
    """The node that each of ``n`` rows ends at in every tree.

    ``rows``, ``features`` and ``values`` list the non-zero entries; ``absent`` holds each feature's value elsewhere.
    """
    used = np.unique(np.concatenate([tree[0][tree[0] >= 0] for tree in trees])) if trees else np.zeros(0, np.int64)
    if not len(used):
        return [np.zeros(n, np.int64) for _ in trees]
    column = np.full(max(used[-1], features.max(initial=0)) + 1, -1)
    column[used] = np.arange(len(used))
    table = np.zeros((n, len(used))) if absent is None else np.tile(absent[used].astype(values.dtype), (n, 1))
    at = column[features]
    found = np.flatnonzero(at >= 0)
    table[rows[found], at[found]] = values[found]
    ends = []
    for feature, cut, left, *_ in trees:
        place, node = column[feature], np.zeros(n, np.int64)
        while (inner := np.flatnonzero(feature[node] >= 0)).size:
            here = node[inner]
            node[inner] = left[here] + (table[inner, place[here]] > cut[here])
        ends.append(node)
    return ends


def margins(trees: list[list[np.ndarray]], ends: list[np.ndarray], step: float, n: int) -> np.ndarray:
    """Sum of the trees' values; all but the first count by the step size."""
    total = np.zeros(n)
    for number, (tree, end) in enumerate(zip(trees, ends, strict=True)):
        total += tree[3][end] * (step if number else 1.0)
    return total


def pack(bins: Bins) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Partition function that turns rows (label, indices, values) into blocks of cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(start, BLOCK_ROWS)
                features = rows.column("indices").flatten().to_numpy(zero_copy_only=False)
                cells = bins.cells(features, rows.column("values").flatten().to_numpy(zero_copy_only=False))
                sizes = np.diff(rows.column("indices").offsets.to_numpy())
                labels = rows.column("label").to_numpy(zero_copy_only=False)
                yield pa.record_batch({"labels": [labels.astype(np.int8).tobytes()], "sizes": [sizes.astype(np.int32).tobytes()],
                                       "cells": [cells.astype(np.int32).tobytes()]})
    return run


def fitted_bins(rows: DataFrame, n: int, most: int) -> Bins:
    """Cuts of every feature, from the values of all ``n`` rows."""
    features = rows.select("size").first()[0]
    most = min(most, n)

    def cut(values: pd.Series, counts: pd.Series) -> pd.Series:
        found = []
        for value, count in zip(values, counts, strict=True):
            value, count = value[value != 0], count[value != 0]
            if n > count.sum():
                value, count = np.append(value, 0.0), np.append(count, n - count.sum())
            order = np.argsort(value)
            found.append(thresholds(count[order].astype(np.float64), value[order], most))
        return pd.Series(found)

    entries = rows.select(F.explode(F.arrays_zip("indices", "values")).alias("e")).select(F.col("e.indices").alias("feature"), F.col("e.values").alias("value"))
    per_value = entries.groupBy("feature", "value").count().groupBy("feature").agg(F.collect_list(F.struct("value", "count")).alias("seen"))
    cuts = per_value.select("feature", F.pandas_udf(cut, "array<double>")("seen.value", "seen.count").alias("cuts")).collect()
    return Bins({r["feature"]: np.array(r["cuts"]) for r in cuts}, features)


def packed_rows(df: DataFrame, vector: str, label_col: str, n: int, most: int) -> tuple[DataFrame, Bins]:
    """The ``n`` rows as written blocks of cells, and the bins, at most ``most`` of a feature."""
    label = F.col(label_col)
    indices, values = sparse_parts(vector)
    size = F.coalesce(F.unwrap_udt(vector)["size"], F.size(values))
    known = F.when(label.isin(0, 1), label.cast("int")).otherwise(F.raise_error(F.lit("labels must be 0 or 1")))
    rows = df.select(known.alias("label"), size.alias("size"), indices.alias("indices"), values.alias("values"))
    bins = fitted_bins(rows, n, most)
    path = fresh_dir(df.sparkSession, "boosting")
    rows.select("label", "indices", "values").mapInArrow(pack(bins), "labels binary, sizes binary, cells binary") \
        .repartition(df.sparkSession.sparkContext.defaultParallelism).write.parquet(path)
    blocks = df.sparkSession.read.schema("labels binary, sizes binary, cells binary").parquet(path)
    return blocks, bins


def level_sums(bins: Bins, trees: list[list[Node]], growing: list[Node], nodes: list[int], step: float) -> Callable:
    """Partition function: rows and residuals per cell of the given nodes of the growing tree, by share of the features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(bins.upper)
        counts, sums = np.zeros(len(nodes) * width, np.int64), np.zeros(len(nodes) * width)
        totals = np.zeros((2, len(nodes)))
        slot = np.full(len(growing), -1)
        slot[nodes] = np.arange(len(nodes))
        grown, last = [columns(tree) for tree in trees], columns(growing)
        # Few features split a node, so most entries of a text play no part in where it ends.
        splits = np.isin(bins.feature, np.concatenate([tree[0] for tree in (*grown, last)]))
        for batch in batches:
            for labels, sizes, cells in zip(*(batch.column(c) for c in ("labels", "sizes", "cells")), strict=True):
                signs = np.frombuffer(labels.as_buffer(), np.int8) * 2.0 - 1
                n, cells = len(signs), np.frombuffer(cells.as_buffer(), np.int32)
                rows = np.repeat(np.arange(n), np.frombuffer(sizes.as_buffer(), np.int32))
                told = np.flatnonzero(splits[cells])
                *ends, end = walk([*grown, last], rows[told], bins.feature[cells[told]], cells[told], bins.zero, n)
                residuals = 4 * signs / (1 + np.exp(2 * signs * margins(grown, ends, step, n))) if trees else signs
                own = slot[end]
                totals += [np.bincount(own[own >= 0], w, len(nodes)) for w in (None, residuals[own >= 0])]
                at, weights = (own * width)[rows] + cells, residuals[rows]
                if own.min(initial=0) < 0:
                    still = np.flatnonzero(own[rows] >= 0)
                    at, weights = at[still], weights[still]
                np.add.at(counts, at, 1)
                np.add.at(sums, at, weights)
        edges = bins.first[np.linspace(0, len(bins.first) - 1, SHARES + 1).astype(int)]
        for number in range(len(nodes)):
            for share, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                part = slice(number * width + low, number * width + high)
                yield pa.record_batch({
                    "node": pa.array([nodes[number]], pa.int32()), "share": pa.array([share], pa.int32()), "first": pa.array([low], pa.int32()),
                    "rows": [totals[0, number]], "total": [totals[1, number]], "counts": [counts[part].tobytes()], "sums": [sums[part].tobytes()]})
    return run


def best_split(bins: Bins) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Group function: the best split of a node among a share of the features."""
    def run(parts: pd.DataFrame) -> pd.DataFrame:
        first, rows, total = int(parts["first"].iloc[0]), parts["rows"].sum(), parts["total"].sum()
        counts = sum(np.frombuffer(c, np.int64) for c in parts["counts"]).astype(np.float64)
        sums = sum(np.frombuffer(s) for s in parts["sums"])
        feature, gain, cell, left = bins.feature[first:first + len(counts)], 0.0, -1, (0.0, 0.0)
        if len(counts) and rows:
            starts = np.flatnonzero(np.diff(feature, prepend=-1))
            zero = bins.zero[feature[starts]] - first
            # Rows that lack a feature are in the bin of zero.
            counts[zero] += rows - np.add.reduceat(counts, starts)
            sums[zero] += total - np.add.reduceat(sums, starts)
            lengths = np.diff(np.append(starts, len(counts)))
            under, below = (np.cumsum(x) - np.repeat(np.cumsum(x)[starts] - x[starts], lengths) for x in (counts, sums))
            inside = (under > 0) & (under < rows)
            inside[starts + lengths - 1] = False
            with np.errstate(divide="ignore", invalid="ignore"):
                gains = (below ** 2 / under + (total - below) ** 2 / (rows - under) - total ** 2 / rows) / rows
            gains = np.where(inside, gains, -np.inf)
            at = int(np.argmax(gains))
            if gains[at] > LEAST_GAIN:
                gain, cell, left = float(gains[at]), first + at, (under[at], below[at])
        return pd.DataFrame({"node": [int(parts["node"].iloc[0])], "cell": [cell], "gain": [gain], "rows": [rows], "total": [total],
                             "left_rows": [left[0]], "left_total": [left[1]]})
    return run


class BoostedTrees(Estimator, HasFeaturesCol, HasLabelCol, HasMaxIter, HasStepSize, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Gradient-boosted trees that tell label 1 from label 0.

    Only MLlib's fit of small tables uses ``seed``; for larger ones nothing is drawn at random.
    """

    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits in a tree", typeConverter=TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "most bins of a feature", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, featuresCol: str = "features", labelCol: str = "label", maxIter: int = 20, maxDepth: int = 5,
                 stepSize: float = 0.1, maxBins: int = 32, seed: int | None = None):
        super().__init__()
        self._setDefault(maxIter=20, maxDepth=5, stepSize=0.1, maxBins=32)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> Model:
        n = df.count()
        if n <= SMALL_TABLE:
            return GBTClassifier(**{p.name: value for p, value in self.extractParamMap().items()}).fit(df)
        vector = self.getFeaturesCol()
        blocks, bins = packed_rows(df, vector, self.getLabelCol(), n, self.getOrDefault(self.maxBins))
        trees: list[list[Node]] = []
        for _ in range(self.getMaxIter()):
            trees.append(self._grow(blocks, bins, trees))
        # Cells serve while fitting; a model compares values.
        named = [[(f, float(bins.upper[int(cut)]) if f >= 0 else 0.0, *rest) for f, cut, *rest in tree] for tree in trees]
        return BoostedTreesModel(featuresCol=vector, trees=json.dumps(named), stepSize=self.getStepSize(), numFeatures=len(bins.first) - 1)

    def _grow(self, blocks: DataFrame, bins: Bins, trees: list[list[Node]]) -> list[Node]:
        tree: list[Node] = [(-1, 0.0, 0, 0.0, 0.0, 0)]
        nodes = [0]
        for _ in range(self.getOrDefault(self.maxDepth)):
            sums = blocks.mapInArrow(level_sums(bins, trees, tree, nodes, self.getStepSize()),
                                     "node int, share int, first int, rows double, total double, counts binary, sums binary")
            found = sums.groupBy("node", "share").applyInPandas(
                best_split(bins), "node int, cell int, gain double, rows double, total double, left_rows double, left_total double").collect()
            best = {}
            for split in sorted(found, key=lambda s: (s["node"], -s["gain"], s["cell"])):
                best.setdefault(split["node"], split)
            nodes = []
            for node, s in best.items():
                if s["cell"] < 0:
                    tree[node] = (-1, 0.0, 0, s["total"] / s["rows"], 0.0, int(s["rows"]))
                    continue
                tree[node] = (int(bins.feature[s["cell"]]), s["cell"], len(tree), s["total"] / s["rows"], s["gain"], int(s["rows"]))
                for n, total in ((s["left_rows"], s["left_total"]), (s["rows"] - s["left_rows"], s["total"] - s["left_total"])):
                    if n > 1:
                        nodes.append(len(tree))
                    tree.append((-1, 0.0, 0, total / n, 0.0, int(n)))
            if not nodes:
                break
        return tree


class BoostedTreesModel(Model, HasFeaturesCol, HasStepSize, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees.  Adds ``rawPrediction``, ``probability`` and ``prediction``, as MLlib's classifiers do."""

    trees = Param(Params._dummy(), "trees", "nodes of every tree, as JSON", typeConverter=TypeConverters.toString)
    numFeatures = Param(Params._dummy(), "numFeatures", "length of the feature vectors", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, featuresCol: str = "features", trees: str = "[]", stepSize: float = 0.1, numFeatures: int = 0):
        super().__init__()
        self._setDefault(trees="[]", stepSize=0.1, numFeatures=0)
        self._set(**self._input_kwargs)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the gain of all splits, weighted by the rows split."""
        gains = np.zeros(self.getOrDefault(self.numFeatures))
        for tree in json.loads(self.getOrDefault(self.trees)):
            for feature, _, _, _, gain, rows in tree:
                if feature >= 0:
                    gains[feature] += gain * rows
        return DenseVector(gains / (gains.sum() or 1.0))

    def _transform(self, df: DataFrame) -> DataFrame:
        trees, step = [columns(tree) for tree in json.loads(self.getOrDefault(self.trees))], self.getStepSize()

        def margin(indices: pa.Array, values: pa.Array) -> pa.Array:
            n, sizes = len(indices), np.diff(indices.offsets.to_numpy())
            entries = indices.flatten().to_numpy(zero_copy_only=False), values.flatten().to_numpy(zero_copy_only=False)
            return pa.array(margins(trees, walk(trees, np.repeat(np.arange(n), sizes), *entries, None, n), step, n))

        raw = F.arrow_udf(margin, "double")(*sparse_parts(self.getFeaturesCol()))
        scored = df.withColumn("rawPrediction", raw)
        human = 1 / (1 + F.exp(-2 * F.col("rawPrediction")))
        return scored.withColumns({
            "rawPrediction": array_to_vector(F.array(-F.col("rawPrediction"), F.col("rawPrediction"))),
            "probability": array_to_vector(F.array(1 - human, human)),
            "prediction": (F.col("rawPrediction") > 0).cast("double")})
