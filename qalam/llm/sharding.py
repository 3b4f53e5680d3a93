"""Shards of bounded size by extendible hashing.

A document's place is given by the bits of its id's hash.  The directory
starts as one bucket; only buckets over the byte limit split on one more bit,
until every shard fits.  A single document larger than the limit is a shard
of its own.  All of it is DataFrame aggregation and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.llm.common import read_documents, stored
from qalam.session import fresh_dir

SHARD_BYTES = 64 << 20
HASH_BITS = 64


def _byte_counts(placed: DataFrame, depth: int) -> DataFrame:
    """Bytes and documents of every bucket at each depth up to ``depth``."""
    finest = placed.groupBy(F.substring("bits", 1, depth).alias("prefix")) \
        .agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"), F.min("bits").alias("low"), F.max("bits").alias("high"))
    levels = finest.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(depth))))
    return levels.groupBy("depth", F.expr("substring(prefix, 1, depth)").alias("shard")) \
        .agg(F.sum("n_bytes").alias("shard_bytes"), (F.min("low") == F.max("high")).alias("whole"))


def _in_shards(docs: DataFrame, kept: Column, id_col: str, text_col: str, max_bytes: int) -> DataFrame:
    """(kept, n_bytes, shard, depth, shard_bytes) of every row.

    The list of shards is written first, so Spark knows its size and can send
    it to the rows, which then need no shuffle to find their shard.
    """
    size = F.coalesce(F.octet_length(F.col(text_col)).cast("long"), F.lit(0).cast("long"))
    placed = docs.select(kept.alias("kept"), size.alias("n_bytes"),
                         F.lpad(F.bin(F.xxhash64(F.col(id_col))), HASH_BITS, "0").alias("bits"))
    total = placed.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(HASH_BITS, max(1, total // max_bytes).bit_length() + 3)
    while True:
        fits = (F.col("shard_bytes") <= max_bytes) | F.col("whole")
        buckets = _byte_counts(placed, depth).withColumn("fits", fits)
        if depth == HASH_BITS or buckets.where((F.col("depth") == depth) & ~F.col("fits")).isEmpty():
            break
        depth = min(HASH_BITS, depth + 4)
    split = buckets.where(~F.col("fits")).select((F.col("depth") + 1).alias("depth"), F.col("shard").alias("parent"))
    leaves = buckets.where("fits").withColumn("parent", F.expr("substring(shard, 1, depth - 1)"))
    leaves = leaves.where("depth = 0").unionByName(leaves.where("depth > 0").join(split, ["depth", "parent"], "left_semi"), True)
    leaves = stored(leaves.select("depth", "shard", "shard_bytes"), "shards")
    depths = sorted(row[0] for row in leaves.select("depth").distinct().collect())
    if not depths:
        return placed.select("kept", "n_bytes", F.lit("").alias("shard"), F.lit(0).alias("depth"), F.lit(0).cast("long").alias("shard_bytes"))
    candidates = placed.withColumn("depth", F.explode(F.array(*map(F.lit, depths)))) \
        .withColumn("shard", F.expr("substring(bits, 1, depth)"))
    return candidates.join(leaves, ["depth", "shard"]).select("kept", "n_bytes", "shard", "depth", "shard_bytes")


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Shard of every row: id, n_bytes, shard (its hash prefix in bits), depth, shard_bytes.

    A null text has no bytes.  Rows that repeat an id share a shard, however
    large they are together.  An empty table gives no rows.
    """
    return _in_shards(docs, F.col(id_col), id_col, text_col, max_bytes).withColumnRenamed("kept", id_col)


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = SHARD_BYTES) -> str:
    """Write the documents to a new folder, one sub-folder per shard, and return the column that names the shards.

    A shard's folder is ``shard=b`` and its hash prefix in bits.  Where the
    documents have a column of that name, underscores are added to the folders'.
    """
    name = "shard"
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    rows = _in_shards(docs, F.struct("*"), id_col, text_col, max_bytes).select("kept.*", F.concat(F.lit("b"), "shard").alias(name))
    rows.repartition(name).write.partitionBy(name).parquet(path)
    return name


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents in shards of at most 64 MiB of text, and tell from the files where each one is.

    Returns doc_id, n_bytes, shard (its hash prefix in bits), depth and shard_bytes.
    """
    docs, path = read_documents(spark, base_dir), fresh_dir(spark, "shards")
    name = write_shards(docs, path)
    written = spark.read.schema(docs.schema.add(name, "string")).parquet(path) \
        .select("doc_id", F.coalesce(F.octet_length("text").cast("long"), F.lit(0)).alias("n_bytes"), F.expr(f"substring({name}, 2)").alias("shard"))
    sizes = written.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return written.join(sizes, "shard").select("doc_id", "n_bytes", "shard", F.length("shard").alias("depth"), "shard_bytes")
