"""Readers for the corpus tables, each with a declared schema.

Declaring the schema keeps Spark from sampling files to infer one, fixes the
column types the jobs rely on, and lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_ROWS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("abstract_text", T.StringType()),
    T.StructField("source_split", T.StringType()),
    T.StructField("generated_by", T.StringType()),
    T.StructField("label", T.LongType()),
])

# Generators whose rewrites appear as columns of the wide source, in column order.
GENERATORS = ("allam", "jais", "llama", "openai")

WIDE_ABSTRACTS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("abstract_id", T.LongType()),
    T.StructField("source_split", T.StringType()),
    T.StructField("original_abstract", T.StringType()),
] + [T.StructField(f"{g}_generated_abstract", T.StringType()) for g in GENERATORS])

INBOX_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("raw_line", T.StringType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("pred_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("eval_set", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
])

STOPWORDS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("lang", T.StringType()),
])

INBOX_ORIGINS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("generated_by", T.StringType()),
])

SCHEMAS = {
    "corpus_rows": CORPUS_ROWS_SCHEMA,
    "wide_abstracts": WIDE_ABSTRACTS_SCHEMA,
    "inbox_lines": INBOX_LINES_SCHEMA,
    "inbox_origins": INBOX_ORIGINS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "stopwords": STOPWORDS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def corpus_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The long raw corpus: one row per human or machine text."""
    return read_table(spark, base_dir, "corpus_rows")


def wide_abstracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide source: one row per abstract and split, one column per generator."""
    return read_table(spark, base_dir, "wide_abstracts")


def inbox_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stream inbox as a table of (file, line) rows."""
    return read_table(spark, base_dir, "inbox_lines")


def inbox_origins(spark: SparkSession, base_dir: str) -> DataFrame:
    """The producers' register of who wrote each inbox line."""
    return read_table(spark, base_dir, "inbox_origins")


def predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored classifier scores of held-out corpus rows."""
    return read_table(spark, base_dir, "predictions")


def stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Arabic stop list."""
    return read_table(spark, base_dir, "stopwords")
