"""Nearest neighbours by inner product, from a forest of random-projection trees.

The trees are fitted on a bounded sample and broadcast; every vector is filed
under its leaf in each tree.  A query walks all trees through one shared
priority queue, always on to the branch with the smallest distance to the
splits passed, until it has its number of leaves.  Vectors and queries then
meet by leaf, where the exact products are worked out, and each query's best
candidates are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalam.llm.common import stored
from qalam.sources.tables import table_path

TREES = 6
LEAVES = 32
PROBED_SHARE = 0.25
SAMPLE_VECTORS = 50_000
SLICE_VECTORS = 50_000
SCORES_AT_ONCE = 4_000_000


@dataclass
class Tree:
    """Splits of one tree, and how many fitted vectors each leaf holds; a child below zero is leaf ``-1 - child``."""

    normals: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    sizes: list[int]


def grow_tree(vectors: np.ndarray, leaf_size: int, rng: np.random.Generator) -> Tree:
    """Split at the median along the line between two random vectors until leaves are small."""
    normals, cuts, children, sizes = [], [], [], []
    waiting = [(np.arange(len(vectors)), -1, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        if len(rows) > leaf_size or parent < 0:
            a, b = vectors[rng.choice(rows, 2)] if len(rows) else np.zeros((2, vectors.shape[1]))
            normal = a - b if np.any(a != b) else rng.normal(size=vectors.shape[1])
            normal = normal / np.linalg.norm(normal)
            along = vectors[rows] @ normal
            cut = np.median(along) if len(rows) else 0.0
            node = len(normals)
            normals.append(normal)
            cuts.append(cut)
            children.append([0, 0])
            right = along > cut
            if right.any() or parent < 0:
                waiting += [(rows[~right], node, 0), (rows[right], node, 1)]
                if parent >= 0:
                    children[parent][side] = node
                continue
            normals.pop(), cuts.pop(), children.pop()
        children[parent][side] = -1 - len(sizes)
        sizes.append(len(rows))
    return Tree(np.array(normals), np.array(cuts), np.array(children), sizes)


def leaves_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """Leaf of every vector."""
    node = np.zeros(len(vectors), np.int64)
    while (inner := np.flatnonzero(node >= 0)).size:
        at = node[inner]
        right = np.einsum("ij,ij->i", vectors[inner], tree.normals[at]) > tree.cuts[at]
        node[inner] = tree.children[at, right.astype(int)]
    return -1 - node


def probe(forest: list[Tree], vector: np.ndarray, count: int, needed: int) -> list[tuple[int, int]]:
    """The most promising (tree, leaf) pairs of a query, over all trees together.

    These are ``count``, or more until the leaves of one tree hold ``needed``
    different vectors, or all leaves.
    """
    held = [0] * len(forest)
    queue = [(0.0, t, 0) for t in range(len(forest))]
    margins = [tree.normals @ vector - tree.cuts for tree in forest]
    found: list[tuple[int, int]] = []
    while queue and (len(found) < count or max(held) < needed):
        far, t, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[t][node]
            near, other = forest[t].children[node][::1 if margin <= 0 else -1]
            heapq.heappush(queue, (max(far, abs(margin)), t, int(other)))
            node = int(near)
        found.append((t, -1 - node))
        held[t] += forest[t].sizes[-1 - node]
    return found


def highest(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, score) of each row's ``count`` highest scores, ties to the first columns."""
    if scores.shape[1] > count:
        least = np.partition(scores, -count, axis=1)[:, [-count]]
        rows, columns = np.nonzero(scores >= least)
    else:
        rows, columns = np.indices(scores.shape).reshape(2, -1)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
    rows, columns = rows[kept], columns[kept]
    return rows, columns, scores[rows, columns]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", probed_share: float = PROBED_SHARE) -> DataFrame:
    """The k nearest other rows found for every row where ``queries`` holds.

    Returns query_id, rank (from 1), vec_id, score: the largest inner products
    in double precision, ties to the smaller id.  Vectors that are null, zero
    or hold a null or non-finite component take no part; shorter vectors count
    as filled up with zeros.  Equal vectors are searched once, under the k + 1
    smallest ids that share them, which is all that a top k can show.

    Each query looks into ``probed_share`` of all leaves, or more until it has
    seen enough vectors for k places.  Vectors without
    clear clusters need about a quarter for a recall of 0.9; for clustered ones a
    smaller share saves most of the comparisons.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asked")) \
        .where(_usable(F.col("vector")))
    copies = rows.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("copy") <= k + 1)
    distinct = stored(copies.groupBy("vector").agg(F.min("id").alias("first"), F.collect_set("id").alias("ids")), "neighbours")
    count, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 1

    def matrix(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), width))
        for row, vector in zip(out, column, strict=True):
            row[:len(vector)] = vector
        return out

    def packed(rows: np.ndarray) -> list[bytes]:
        return [row.tobytes() for row in rows]

    def unpacked(column: pd.Series) -> np.ndarray:
        return np.frombuffer(b"".join(column)).reshape(-1, width)

    share = min(1.0, SAMPLE_VECTORS / max(count, 1))
    sample = distinct.where(F.pmod(F.xxhash64("first"), F.lit(1_000_000)) < share * 1_000_000).select("vector").toPandas()
    points = matrix(sample["vector"])
    rng = np.random.default_rng(11)
    forest = [grow_tree(points, max(32, -(-len(points) // LEAVES)), rng) for _ in range(TREES)]
    slices = max(1, -(-count // (LEAVES * SLICE_VECTORS)))
    probes = max(TREES, round(probed_share * sum(len(tree.cuts) + 1 for tree in forest)))
    shared = spark.sparkContext.broadcast(forest)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = matrix(batch["vector"])
            for t, tree in enumerate(shared.value):
                yield pd.DataFrame({"tree": t, "leaf": leaves_of(tree, found), "slice": batch["first"] % slices,
                                    "first": batch["first"], "vector": packed(found)})

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, vector in zip(batch["first"], matrix(batch["vector"]), strict=True):
                places = [(t, leaf, s) for t, leaf in probe(shared.value, vector, probes, k + 1) for s in range(slices)]
                yield pd.DataFrame(places, columns=["tree", "leaf", "slice"]).assign(first=first, vector=vector.tobytes())

    def compare(asked: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or filed.empty:
            return pd.DataFrame({"asked": [], "first": [], "score": []})
        filed = filed.sort_values("first")
        queries, points, firsts = unpacked(asked["vector"]), unpacked(filed["vector"]), filed["first"].to_numpy()
        found, step = [], max(1, SCORES_AT_ONCE // len(filed))
        for start in range(0, len(queries), step):
            rows, columns, best = highest(queries[start:start + step] @ points.T, k + 1)
            found.append(pd.DataFrame({"asked": asked["first"].to_numpy()[start + rows], "first": firsts[columns], "score": best}))
        return pd.concat(found)

    place = "tree int, leaf long, slice long, first long, vector binary"
    asking = rows.where("asked").select("id", "vector").join(distinct.select("vector", "first"), "vector").select("id", "first")
    asked = distinct.join(asking.select("first").distinct(), "first", "left_semi").select("first", "vector").mapInPandas(ask, place)
    filed = distinct.select("first", "vector").mapInPandas(file, place)
    key = ["tree", "leaf", "slice"]
    pairs = asked.groupBy(*key).cogroup(filed.groupBy(*key)).applyInPandas(compare, "asked long, first long, score double")
    pairs = pairs.groupBy("asked", "first").agg(F.max("score").alias("score"))
    order = [F.desc("score"), F.asc("first")]
    best = pairs.withColumn("place", F.row_number().over(Window.partitionBy("asked").orderBy(*order))).where(F.col("place") <= k + 1)
    named = best.join(distinct.select("first", F.explode("ids").alias("vec_id")), "first")
    order = [F.desc("score"), F.asc("vec_id")]
    named = named.withColumn("place", F.row_number().over(Window.partitionBy("asked").orderBy(*order))).where(F.col("place") <= k + 1)
    result = asking.select(F.col("id").alias("query_id"), F.col("first").alias("asked")).join(named, "asked").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return result.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose vec_id is divisible by 20."""
    vectors = spark.read.parquet(table_path(base_dir, "embeddings"))
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
