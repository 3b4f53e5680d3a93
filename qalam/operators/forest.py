"""Random forests for sparse features, such as hashed words.

All trees grow together, one level at a time, on the packed blocks that boosted
trees use too.  A node looks at a random share of the features, and a text has
few of them, so each task adds up a handful of bins per text and tree.  The sums
meet by tree and group of nodes, where the best splits are found.

Splits and votes are those of MLlib's ``RandomForestClassifier``: Gini impurity,
bootstrap samples, the square root of the features for each node, and the mean
of the leaves' label shares as score.  Small tables are left to that classifier.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.operators.boosting import LEAST_GAIN, SMALL_TABLE, Bins, Node, columns, packed_rows, sparse_parts, walk

GROUP = 64
HELD_ENTRIES = 4_000_000


def chosen_features(seed: int, tree: int, depth: int, nodes: int, features: int, trees: int) -> np.ndarray:
    """The features that each node of a tree's level may split by, one row per node."""
    drawn = np.random.default_rng([seed, tree, depth])
    count = features if trees == 1 else math.ceil(math.sqrt(features))
    steps = np.flatnonzero(np.gcd(np.arange(features + 1), features) == 1)
    # Steps without a common factor with the number of features never meet the same one twice.
    walked = drawn.choice(steps, (nodes, 1)) * np.arange(count) + drawn.integers(features, size=(nodes, 1))
    return drawn.permutation(features)[walked % features]


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's rows of weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[starts], np.add.reduceat(weights[order], starts, axis=0) if len(keys) else weights


def level_counts(bins: Bins, trees: list[list[Node]], growing: list[list[int]], depth: int, seed: int) -> Callable:
    """Partition function: texts of each label per bin of the growing nodes' features, by tree and group of nodes.

    A key is a node's place in its level times the number of cells, plus the
    cell; one cell more stands for all texts of the node.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, features = len(bins.upper) + 1, len(bins.first) - 1
        grown, tables, slots = [columns(t) for t in trees], [], []
        for number, nodes in enumerate(growing):
            allowed = np.zeros((len(nodes) + 1, features), bool)
            np.put_along_axis(allowed[:-1], chosen_features(seed, number, depth, len(nodes), features, len(trees)), True, axis=1)
            tables.append(np.packbits(allowed, axis=1, bitorder="little"))
            slots.append(np.full(len(trees[number]), len(nodes)))
            slots[-1][nodes] = np.arange(len(nodes))

        def sums(held: list[list[tuple[np.ndarray, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
            for number, parts in enumerate(held):
                if parts:
                    keys, weights = summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))
                    edges = np.searchsorted(keys, np.arange(0, len(growing[number]) + GROUP, GROUP) * width)
                    for group, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                        if low < high:
                            yield pa.record_batch({"tree": pa.array([number], pa.int32()), "part": pa.array([group], pa.int32()),
                                                   "keys": [keys[low:high].tobytes()], "weights": [weights[low:high].tobytes()]})

        held, size = [[] for _ in trees], 0
        for batch in batches:
            for labels, sizes, cells in zip(*(batch.column(c) for c in ("labels", "sizes", "cells")), strict=True):
                labels = np.frombuffer(labels.as_buffer(), np.int8)
                drawn = np.random.default_rng([seed, zlib.crc32(cells.as_buffer())]).poisson(1.0, (len(trees), len(labels)))
                cells = np.frombuffer(cells.as_buffer(), np.int32)
                rows, of = np.repeat(np.arange(len(labels)), np.frombuffer(sizes.as_buffer(), np.int32)), bins.feature[cells]
                byte, bit = of >> 3, np.left_shift(1, of & 7).astype(np.uint8)
                for number, end in enumerate(walk(grown, rows, of, cells, bins.zero, len(labels))):
                    if not growing[number]:
                        continue
                    own = np.where(drawn[number] > 0, slots[number][end], len(growing[number]))
                    table = tables[number]
                    hit = np.flatnonzero(table.ravel().take((own * table.shape[1])[rows] + byte) & bit)
                    live = np.flatnonzero(own < len(growing[number]))
                    keys = np.concatenate([own[rows[hit]] * width + cells[hit], own[live] * width + width - 1])
                    texts = np.concatenate([rows[hit], live])
                    weights = np.zeros((len(keys), 2))
                    weights[np.arange(len(keys)), labels[texts]] = drawn[number][texts]
                    held[number].append((keys, weights))
                    size += len(keys)
                if size >= HELD_ENTRIES:
                    yield from sums(held)
                    held, size = [[] for _ in trees], 0
        yield from sums(held)
    return run


def best_splits(bins: Bins) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Group function: the best split of each node in a group, with its texts of each label and those that go left."""
    def run(parts: pd.DataFrame) -> pd.DataFrame:
        width = len(bins.upper) + 1
        keys, weights = summed(np.concatenate([np.frombuffer(k, np.int64) for k in parts["keys"]]),
                               np.concatenate([np.frombuffer(w).reshape(-1, 2) for w in parts["weights"]]))
        whole = keys % width == width - 1
        nodes, total = keys[whole] // width, weights[whole]
        keys, weights = keys[~whole], weights[~whole]
        best = pd.DataFrame({"tree": parts["tree"].iloc[0], "slot": nodes, "cell": -1, "machine": total[:, 0], "human": total[:, 1],
                             "left_machine": 0.0, "left_human": 0.0, "gain": 0.0})
        if not len(keys):
            return best

        def segments(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            node, feature = keys // width, bins.feature[keys % width]
            return np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (feature[1:] != feature[:-1]))), np.searchsorted(nodes, node)

        starts, at = segments(keys)
        # Texts that lack a feature are in the bin of zero.
        zero = keys[starts] // width * width + bins.zero[bins.feature[keys[starts] % width]]
        keys, weights = summed(np.append(keys, zero), np.concatenate([weights, total[at[starts]] - np.add.reduceat(weights, starts, axis=0)]))
        starts, at = segments(keys)
        left = np.cumsum(weights, axis=0)
        left -= np.repeat(left[starts] - weights[starts], np.diff(np.append(starts, len(keys))), axis=0)
        right = total[at] - left

        def purity(texts: np.ndarray) -> np.ndarray:
            return (texts ** 2).sum(axis=1) / texts.sum(axis=1)

        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (purity(left) + purity(right) - purity(total)[at]) / total.sum(axis=1)[at]
        gains = np.where((left.sum(axis=1) > 0) & (right.sum(axis=1) > 0), gains, 0.0)
        order = np.lexsort((-gains, at))
        first = order[np.flatnonzero(np.append(True, at[order][1:] != at[order][:-1]))]
        first = first[gains[first] > LEAST_GAIN]
        best.loc[at[first], ["cell", "left_machine", "left_human", "gain"]] = np.column_stack([keys[first] % width, left[first], gains[first]])
        return best
    return run


class SparseForest(Estimator, HasFeaturesCol, HasLabelCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Random forest that tells label 1 from label 0."""

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", typeConverter=TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits in a tree", typeConverter=TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "most bins of a feature", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, featuresCol: str = "features", labelCol: str = "label", numTrees: int = 20, maxDepth: int = 5,
                 maxBins: int = 32, seed: int | None = None):
        super().__init__()
        self._setDefault(numTrees=20, maxDepth=5, maxBins=32)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> Model:
        n = df.count()
        if n <= SMALL_TABLE:
            return RandomForestClassifier(**{p.name: value for p, value in self.extractParamMap().items()}).fit(df)
        blocks, bins = packed_rows(df, self.getFeaturesCol(), self.getLabelCol(), n, self.getOrDefault(self.maxBins))
        seed, count = self.getSeed() % (1 << 63), self.getOrDefault(self.numTrees)
        trees: list[list[Node]] = [[(-1, 0.0, 0, 0.5, 0.0, 0)] for _ in range(count)]
        growing = [[0] for _ in trees]
        for depth in range(self.getOrDefault(self.maxDepth)):
            if not any(growing):
                break
            sums = blocks.mapInArrow(level_counts(bins, trees, growing, depth, seed), "tree int, part int, keys binary, weights binary")
            found = sums.groupBy("tree", "part").applyInPandas(
                best_splits(bins), "tree int, slot int, cell int, machine double, human double, left_machine double, left_human double, gain double").collect()
            after: list[list[int]] = [[] for _ in trees]
            for s in sorted(found, key=lambda s: (s["tree"], s["slot"])):
                tree, node, texts = trees[s["tree"]], growing[s["tree"]][s["slot"]], s["machine"] + s["human"]
                if s["cell"] < 0:
                    tree[node] = (-1, 0.0, 0, s["human"] / texts, 0.0, int(texts))
                    continue
                tree[node] = (int(bins.feature[s["cell"]]), s["cell"], len(tree), s["human"] / texts, s["gain"], int(texts))
                for machine, human in ((s["left_machine"], s["left_human"]), (s["machine"] - s["left_machine"], s["human"] - s["left_human"])):
                    if machine and human:
                        after[s["tree"]].append(len(tree))
                    tree.append((-1, 0.0, 0, human / (machine + human), 0.0, int(machine + human)))
            growing = after
        # Cells serve while fitting; a model compares values.
        named = [[(f, float(bins.upper[int(cut)]) if f >= 0 else 0.0, left, value) for f, cut, left, value, *_ in tree] for tree in trees]
        return SparseForestModel(featuresCol=self.getFeaturesCol(), trees=json.dumps(named))


class SparseForestModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees.  Adds ``rawPrediction``, ``probability`` and ``prediction``, as MLlib's classifiers do."""

    trees = Param(Params._dummy(), "trees", "nodes of every tree, as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, featuresCol: str = "features", trees: str = "[]"):
        super().__init__()
        self._setDefault(trees="[]")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        trees = [columns(tree) for tree in json.loads(self.getOrDefault(self.trees))]

        def share(indices: pa.Array, values: pa.Array) -> pa.Array:
            total, sizes, starts = np.zeros(len(indices)), np.diff(indices.offsets.to_numpy()), range(0, len(indices), 1_000)
            for start in starts:
                some = slice(start, start + 1_000)
                n = len(total[some])
                entries = (x.slice(start, n).flatten().to_numpy(zero_copy_only=False) for x in (indices, values))
                for tree, end in zip(trees, walk(trees, np.repeat(np.arange(n), sizes[some]), *entries, None, n), strict=True):
                    total[some] += tree[3][end]
            return pa.array(total / len(trees))

        scored = df.withColumn("probability", F.arrow_udf(share, "double")(*sparse_parts(self.getFeaturesCol())))
        human = F.col("probability")
        return scored.withColumns({
            "rawPrediction": array_to_vector(F.array((1 - human) * len(trees), human * len(trees))),
            "probability": array_to_vector(F.array(1 - human, human)),
            "prediction": (human > 0.5).cast("double")})
