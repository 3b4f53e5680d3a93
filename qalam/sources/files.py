"""Parquet and JSON Lines sinks, with read-back checks.

Writers take an explicit path and mode; the jobs in ``qalam.plans`` always
pass a fresh folder of their own, so "overwrite" never replaces data that the
run did not write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    The count is observed during the write itself (no second pass).
    """
    obs = Observation("written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])


def write_partitioned(df: DataFrame, path: str, partition_col: str, mode: str = "overwrite") -> int:
    """Write Parquet with one folder per value of ``partition_col``; returns rows written.

    A ``rebalance`` on the partition column groups each value's rows into few
    files while letting adaptive execution split a dominant value into several
    similar-sized files instead of one huge one.
    """
    obs = Observation("written")
    (df.hint("rebalance", partition_col)
       .observe(obs, F.count(F.lit(1)).alias("rows"))
       .write.mode(mode).partitionBy(partition_col).parquet(path))
    return int(obs.get["rows"])


def read_back(spark: SparkSession, path: str, schema: T.StructType | None = None,
              expected_rows: int | None = None) -> DataFrame:
    """Read a written Parquet table; with ``expected_rows``, fail unless the count matches."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    if expected_rows is not None:
        found = df.count()
        if found != expected_rows:
            raise RuntimeError(f"read back {found} rows from {path}, wrote {expected_rows}")
    return df


def partition_audit(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """Rows, data files and bytes per partition value of a partitioned Parquet table.

    Uses the scan's hidden file metadata column, so it counts only files the
    Parquet reader reads (no ``_SUCCESS``, checksum or metadata files), and
    needs one pass that reads no data columns.
    """
    df = spark.read.parquet(path)
    per_file = df.groupBy(partition_col, F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.file_size").alias("size")).agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(partition_col).agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("files"),
        F.sum("size").cast("long").alias("bytes"))


def export_jsonl(df: DataFrame, path: str, max_records_per_file: int, mode: str = "overwrite") -> int:
    """Write JSON Lines (UTF-8, non-ASCII unescaped) with at most N records per file."""
    obs = Observation("exported")
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
       .write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
       .option("encoding", "UTF-8").json(path))
    return int(obs.get["rows"])


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines files under a declared schema."""
    return spark.read.schema(schema).json(path)


def file_record_counts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records per JSON Lines file of a folder (to verify a per-file cap)."""
    df = spark.read.schema(schema).json(path)
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("records"))
