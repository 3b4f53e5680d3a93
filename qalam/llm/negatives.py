"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are filed in an inverted multi-index.  Each half of the vector has its
own codebook, and a pair of codes is a cell.  For an anchor, a half's best
possible score in a code is its product with the centre plus its length times
the code's radius, so the sum over both halves bounds every row of a cell.  A
heap visits cells from the highest bound down and stops once no further cell can
reach the score window that is still open, which makes the result exact.

Rows are dealt into slices of a bounded size by their id's hash, whatever their
vectors and labels are.  Every anchor searches each slice, and the slices' short
lists are merged.  Codebooks are fitted on a bounded sample; they only decide how
early a search stops, not what it finds.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalam.llm.common import stored
from qalam.sources.tables import table_path

STEPS = 256
POSITIVES = 5
NEGATIVES = 5
NEAREST_PERCENT = 80
CODES = 8
SAMPLE_ROWS = 20_000
ANCHORS_AT_ONCE = 50_000


def slice_count(rows: int) -> int:
    """Number of slices: 8,192 rows each, up to 200,000 in large tables so that anchors travel less."""
    return max(1, -(-rows // min(200_000, max(8_192, rows // 128))))


def fit_codebook(points: np.ndarray, rng: np.random.Generator, rounds: int = 6) -> np.ndarray:
    """Centres of the points by Lloyd's method; CODES at most."""
    centres = np.unique(points[rng.permutation(len(points))[:CODES]], axis=0) if len(points) else np.zeros((1, points.shape[1]))
    for _ in range(rounds):
        codes = nearest_code(points, centres)
        for code in np.unique(codes):
            centres[code] = points[codes == code].mean(axis=0)
    return centres


def nearest_code(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows, filled up with zeros to ``width``."""
    lengths = np.concatenate([np.zeros(0, np.int64), *[np.diff(c.offsets.to_numpy()) for c in column.chunks]]).astype(np.int64)
    values = np.concatenate([np.zeros(0, np.int64), *[c.flatten().to_numpy() for c in column.chunks]])
    out = np.zeros((len(lengths), width), np.int64)
    starts = np.cumsum(lengths) - lengths
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(starts, lengths)] = values
    return out


class CellIndex:
    """A slice's rows by cell, and the cells in order of what they can score at best."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray], longest_query: float):
        halves = np.split(vectors.astype(float), [codebooks[0].shape[1]], axis=1)
        codes = [nearest_code(half, book) for half, book in zip(halves, codebooks, strict=True)]
        self.codebooks, self.radii = codebooks, []
        for half, code, book in zip(halves, codes, codebooks, strict=True):
            radius = np.zeros(len(book))
            np.maximum.at(radius, code, np.linalg.norm(half - book[code], axis=1))
            self.radii.append(radius)
        cells = codes[0] * len(codebooks[1]) + codes[1]
        order = np.lexsort((ids, cells))
        self.starts = np.searchsorted(cells[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))
        self.ids, self.labels = ids[order], labels[order]
        # Whole numbers are exact in floating point as long as no sum of products leaves its range.
        largest = longest_query * np.linalg.norm(vectors.astype(float), axis=1).max(initial=0)
        self.kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
        self.vectors = vectors[order].astype(self.kind)
        self.slack = 0.5 + 1e-9 * largest

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, slice, np.ndarray]]:
        """(bound, rows, scores) of each cell with rows, highest bound first; no row beats its cell's bound."""
        halves = np.split(query.astype(float), [self.codebooks[0].shape[1]])
        best = [book @ half + np.linalg.norm(half) * radius for half, book, radius in zip(halves, self.codebooks, self.radii, strict=True)]
        first, second = np.argsort(-best[0]), np.argsort(-best[1])
        exact = query.astype(self.kind)
        waiting = [(-best[0][first[0]] - best[1][second[0]], 0, 0)]
        while waiting:
            bound, a, b = heapq.heappop(waiting)
            if b + 1 < len(second):
                heapq.heappush(waiting, (-best[0][first[a]] - best[1][second[b + 1]], a, b + 1))
            if b == 0 and a + 1 < len(first):
                heapq.heappush(waiting, (-best[0][first[a + 1]] - best[1][second[0]], a + 1, 0))
            cell = first[a] * len(second) + second[b]
            rows = slice(self.starts[cell], self.starts[cell + 1])
            if rows.start < rows.stop:
                yield -bound + self.slack, rows, (self.vectors[rows] @ exact).astype(np.int64)


class Best:
    """The ``count`` highest scores in a window, ties to the smaller id."""

    def __init__(self, count: int, low: int | None = None, high: int | None = None):
        self.count, self.low, self.high = count, low, high
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        least = self.needed()
        fits = np.ones(len(ids), bool) if least is None else scores >= least
        if self.high is not None:
            fits &= scores <= self.high
        if fits.any():
            ids, scores = np.append(self.ids, ids[fits]), np.append(self.scores, scores[fits])
            order = np.lexsort((ids, -scores))[:self.count]
            self.ids, self.scores = ids[order], scores[order]

    def needed(self) -> int | None:
        """Lowest score that could still enter; None while any could."""
        return int(self.scores[-1]) if len(self.scores) == self.count else self.low


def search(index: CellIndex, query: np.ndarray, allowed: Callable[[slice], np.ndarray], windows: list[Best]) -> None:
    """Fill the windows from the allowed rows; cells are left out only if none of their rows can enter a window."""
    for bound, rows, scores in index.visit(query):
        needed = [window.needed() for window in windows]
        if None not in needed and bound < min(needed, default=np.inf):
            return
        keep = allowed(rows)
        for window in windows:
            window.add(index.ids[rows][keep], scores[keep])


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy().astype(np.int64)


def _searched(asked: pa.Table, filed: pa.Table, codebooks: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, CellIndex]:
    width = sum(book.shape[1] for book in codebooks)
    queries = matrix(asked["vector"], width)
    longest = np.linalg.norm(queries.astype(float), axis=1).max(initial=0)
    return queries, CellIndex(_numbers(filed, "id"), _numbers(filed, "label"), matrix(filed["vector"], width), codebooks, longest)


def _table(columns: dict[str, list[np.ndarray]]) -> pa.Table:
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *parts]) for name, parts in columns.items()})


def _find_positives(codebooks: tuple[np.ndarray, np.ndarray], count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Function giving each anchor's best rows in a slice of its own label."""
    def run(asked: pa.Table, filed: pa.Table) -> pa.Table:
        found: dict[str, list[np.ndarray]] = {"anchor_id": [], "positive_id": [], "positive_score": []}
        if len(asked) and len(filed):
            queries, index = _searched(asked, filed, codebooks)
            for anchor, query in zip(_numbers(asked, "id"), queries, strict=True):
                best = Best(count)
                search(index, query, lambda rows, anchor=anchor: index.ids[rows] != anchor, [best])
                for name, values in zip(found, (np.full(len(best.ids), anchor), best.ids, best.scores), strict=True):
                    found[name].append(values)
        return _table(found)
    return run


def _find_negatives(codebooks: tuple[np.ndarray, np.ndarray], count: int, percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Function giving, for each positive of an anchor, the best rows of other labels in its window."""
    def run(asked: pa.Table, filed: pa.Table) -> pa.Table:
        found: dict[str, list[np.ndarray]] = {"anchor_id": [], "positive_id": [], "positive_score": [], "negative_id": [], "negative_score": []}
        if len(asked) and len(filed):
            queries, index = _searched(asked, filed, codebooks)
            for anchor, label, positives, query in zip(_numbers(asked, "id"), _numbers(asked, "label"), asked["positives"].to_pylist(), queries, strict=True):
                positives = [p for p in positives if p["positive_score"] >= 0]
                windows = [Best(count, -(-percent * p["positive_score"] // 100), p["positive_score"]) for p in positives]
                search(index, query, lambda rows, label=label: index.labels[rows] != label, windows)
                for positive, best in zip(positives, windows, strict=True):
                    same = [np.full(len(best.ids), x) for x in (anchor, positive["positive_id"], positive["positive_score"])]
                    for name, values in zip(found, (*same, best.ids, best.scores), strict=True):
                        found[name].append(values)
        return _table(found)
    return run


def _first(rows: DataFrame, groups: list[str], score: str, row_id: str, count: int) -> DataFrame:
    """Each group's ``count`` best rows with their rank from 1."""
    order = Window.partitionBy(*groups).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, percent: int = NEAREST_PERCENT) -> DataFrame:
    """Hard negatives of every row where ``anchors``, a condition on the columns ``id`` and ``label``, holds.

    Components count in whole steps of 1/256, rounded down, so scores are exact
    integers; higher ones come first and ties go to the smaller id.  An anchor's
    positives are the best other rows of its label.  For each of them come the
    best rows of other labels that score at least ``percent`` percent of the
    positive's score, and not more than it.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Rows without id, label or vector, or with a null or
    non-finite component, take no part.  Of rows that repeat an id, the one with
    the smallest label and vector counts.  Shorter vectors are filled up with zeros.
    """
    spark = rows.sparkSession
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")) \
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("vector", finite), F.lit(False)))
    whole = usable.select("id", F.struct("label", F.transform("vector", lambda x: F.floor(x * STEPS)).alias("vector")).alias("row"))
    filed = stored(whole.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "negatives")
    count, width, asked_count = filed.agg(F.count("*"), F.max(F.size("vector")), F.count_if(anchors)).first()
    width, slices, parts = max(width or 1, 2), slice_count(count), max(1, -(-(asked_count or 0) // ANCHORS_AT_ONCE))

    share = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE_ROWS / max(count, 1))
    sample = matrix(filed.where(share).select("vector").toArrow()["vector"], width).astype(float)
    rng = np.random.default_rng(3)
    codebooks = (fit_codebook(sample[:, :width // 2], rng), fit_codebook(sample[:, width // 2:], rng))

    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    filed = filed.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int"))
    in_parts = filed.withColumn("part", each(parts))
    asked = filed.where(anchors).select(*[F.col(c).alias(c) for c in ("id", "label", "vector")]).withColumn("part", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(parts)).cast("int"))

    key = ["label", "slice", "part"]
    near = asked.withColumn("slice", each(slices)).groupBy(*key).cogroup(in_parts.groupBy(*key)) \
        .applyInArrow(_find_positives(codebooks, positives), "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    windows = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    key = ["slice", "part"]
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    opened = asked.join(stored(windows, "negatives"), F.col("id") == F.col("anchor_id")).drop("anchor_id").withColumn("slice", each(slices))
    hard = opened.groupBy(*key).cogroup(in_parts.groupBy(*key)).applyInArrow(_find_negatives(codebooks, negatives, percent), schema)
    hard = _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every embedding whose vec_id is divisible by 100.

    Every seventh row counts under the next label, modulo ten, which gives the
    labels some noise to mine against.
    """
    rows = spark.read.parquet(table_path(base_dir, "embeddings"))
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", noisy), F.col("id") % 100 == 0)
