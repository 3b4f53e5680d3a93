"""Interleaving of sources to target weights by Pfair scheduling.

Each source's rows form blocks.  Block k of a source with weight w is released
at slot floor(k / w) and due by slot ceil((k + 1) / w); in every slot the
released block with the earliest deadline goes next.  No source is then ever a
whole block ahead of or behind its share.  Weights are taken exactly as given,
so nothing adds up over a long mix.  The schedule is worked out on the driver,
one step for each block of rows, and joined to the rows by range.  Blocks grow
with the table so that there are never more than about MOST_BLOCKS of them.
"""

from __future__ import annotations

import heapq
from array import array

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalam.llm.common import read_documents

BLOCK_ROWS = 64
MOST_BLOCKS = 1_000_000
ROWS_PER_RANGE = 4_000


def tempered_weights(docs: DataFrame, source_col: str = "source", power: float = 0.5) -> dict[str | None, float]:
    """Target weights that soften the sources' sizes: each row count raised to ``power``."""
    counts = docs.groupBy(F.col(source_col).alias("source")).count().collect()
    return {row["source"]: row["count"] ** power for row in counts}


def pfair_slots(weights: dict[str | None, float], blocks: dict[str | None, int]) -> dict[str | None, array]:
    """Slots of each source's blocks, earliest deadline first among released blocks.

    A source without a positive weight gets no slots.  Where sources have run
    out, a slot stays empty if no other block is released yet.
    """
    exact = {s: float(w).as_integer_ratio() for s, w in weights.items() if w > 0}
    scale = max((below for _, below in exact.values()), default=1)
    shares = [(s, above * (scale // below)) for s, (above, below) in exact.items()]
    total = sum(share for _, share in shares)
    slots: dict[str | None, array] = {s: array("q") for s, _ in shares}
    waiting = [(0, i) for i, (s, _) in enumerate(shares) if blocks.get(s)]
    ready: list[tuple[int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, i = heapq.heappop(waiting)
            source, share = shares[i]
            heapq.heappush(ready, (-(-(len(slots[source]) + 1) * total // share), i))
        _, i = heapq.heappop(ready)
        source, share = shares[i]
        slots[source].append(slot)
        if len(slots[source]) < blocks[source]:
            heapq.heappush(waiting, (len(slots[source]) * total // share, i))
        slot += 1
    return slots


def with_slots(docs: DataFrame, weights: dict[str | None, float], id_col: str = "doc_id",
               source_col: str = "source", block_rows: int | None = None) -> DataFrame:
    """Every row as (row, source, block, place, slot): its block, place in the block, and the block's slot.

    Rows of a source are taken in the order of their id's hash.  A null source
    is a source of its own; sources that ``weights`` leaves out get no slot
    and are removed.  When a source has run out the others go on at their own
    pace, so every row of a weighted source is kept.  Blocks have BLOCK_ROWS
    rows, or a MOST_BLOCKS-th of the table if that is more.
    """
    spark = docs.sparkSession
    counts = {row[0]: row[1] for row in docs.groupBy(F.col(source_col).cast("string")).count().collect()}
    block_rows = block_rows or max(BLOCK_ROWS, -(-sum(counts.values()) // MOST_BLOCKS))
    slots = pfair_slots(weights, {s: -(-n // block_rows) for s, n in counts.items()})
    schedule = spark.createDataFrame(pa.table({
        "source": pa.array([s for s, own in slots.items() for _ in own], pa.string()),
        "block": pa.array([k for own in slots.values() for k in range(len(own))], pa.int64()),
        "slot": pa.array([slot for own in slots.values() for slot in own], pa.int64())}))
    ranges = max(1, -(-sum(counts.values()) // ROWS_PER_RANGE))
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 32)
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).cast("string").alias("source"), F.col(id_col).alias("id"), place.alias("at"))
    rows = rows.withColumn("range", F.shiftright(F.col("at") * ranges, 32))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source", "range").count() \
        .select("source", "range", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    touched = offsets.withColumn("block", F.explode(F.expr(f"sequence(offset div {block_rows}, (offset + count - 1) div {block_rows})")))
    planned = touched.alias("a").join(schedule.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.block") == F.col("b.block"))) \
        .groupBy("a.source", "range", "offset").agg(F.array_sort(F.collect_list(F.struct("a.block", "slot"))).alias("blocks"))
    within = Window.partitionBy("source", "range").orderBy("at", "id")
    ranked = rows.withColumn("rank", F.row_number().over(within) - 1).alias("a") \
        .join(planned.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.range") == F.col("b.range"))) \
        .select("row", "a.source", (F.col("rank") + F.col("offset")).alias("rank"), "blocks")
    blocks = ranked.withColumn("block", F.floor(F.col("rank") / block_rows)).withColumn("place", (F.col("rank") % block_rows).cast("int"))
    return blocks.select("row", "source", "block", "place", F.expr("blocks[cast(block - blocks[0].block as int)].slot").alias("slot"))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in a mix weighted by the square root of each source's size.

    Returns doc_id, source, block, place, slot; reading by slot, then place, gives the mix.
    """
    docs = read_documents(spark, base_dir).select("doc_id", "source")
    return with_slots(docs, tempered_weights(docs)).select("row.doc_id", "source", "block", "place", "slot")


def order_by_mix(docs: DataFrame, position_col: str | None = None) -> DataFrame:
    """The same documents, sorted so that reading them in order gives the mix.

    ``position_col`` names a column to add that rises with the place in the mix,
    for readers that do not keep the order of rows.
    """
    mixed = with_slots(docs, tempered_weights(docs)).orderBy("slot", "place")
    position = F.shiftleft("slot", 32) + F.col("place")
    return mixed.select("row.*", *([position.alias(position_col)] if position_col else []))
