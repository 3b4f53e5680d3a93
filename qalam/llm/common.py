"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.session import fresh_dir
from qalam.sources.tables import table_path


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The `documents` table of a folder."""
    return spark.read.parquet(table_path(base_dir, "documents"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor re-reads files instead of
    recomputing every earlier step.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """Whether a row belongs to the third of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def sampled_per_group(rows: DataFrame, id_col: str, group_col: str, quota: int) -> DataFrame:
    """About ``quota`` rows of each group, chosen by a hash of the id; small groups stay whole."""
    sizes = {r[0]: r[1] for r in rows.groupBy(group_col).count().collect()}
    if not sizes:
        return rows
    share = F.create_map(*[F.lit(x) for g, n in sizes.items() for x in (g, min(1.0, quota / n))])
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1_000_000
    return rows.where(place < share[F.col(group_col)])
