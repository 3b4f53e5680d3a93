"""Corpus jobs: ingest, deduplicate, split, store and audit the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalam.functions import text as tx
from qalam.operators import corpus as co
from qalam.plans import sql_terms as q
from qalam.session import fresh_dir
from qalam.sources import files, tables

# ---------------------------------------------------------------- dedup_corpus

DEDUP_CORPUS_SQL = f"""WITH {q.DOCS_CTE}
SELECT row_id, parent_id, abstract_text, source_split, generated_by, label FROM docs"""


def dedup_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-blank corpus rows, one per exact text, the row with the lowest row_id kept."""
    return co.documents(tables.corpus_rows(spark, base_dir))


# --------------------------------------------------------------- split_dataset

SPLIT_DATASET_SQL = f"SELECT row_id, {q.split_name('parent_id')} AS set FROM corpus_rows"


def split_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every corpus row with its train / validation / test set, by a seeded hash of its parent."""
    rows = tables.corpus_rows(spark, base_dir).select("row_id", "parent_id")
    return co.with_split(rows).select("row_id", "set")


# ------------------------------------------------------------ stage_row_counts

STAGE_ROW_COUNTS_SQL = f"""WITH {q.DOCS_CTE}
SELECT 'raw' AS stage, count(*) AS rows FROM corpus_rows
UNION ALL SELECT 'nonblank', count(*) FROM corpus_rows WHERE NOT {q.blank('abstract_text')}
UNION ALL SELECT 'deduplicated', count(*) FROM docs
UNION ALL SELECT s.stage, count(d.row_id) FROM (VALUES ('train'), ('validation'), ('test')) s(stage)
  LEFT JOIN docs d ON {q.split_name('d.parent_id')} = s.stage GROUP BY s.stage"""


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows at each stage: raw, non-blank, deduplicated, and the three sets.

    One aggregation pass over the corpus gives raw and non-blank counts; the
    deduplicated documents give the rest.
    """
    corpus = tables.corpus_rows(spark, base_dir)
    first = corpus.agg(F.count(F.lit(1)).alias("raw"),
                       F.count_if(~tx.is_blank("abstract_text")).alias("nonblank"))
    docs = co.with_split(co.documents(corpus.select("row_id", "parent_id", "abstract_text")))
    return stage_table(first, docs)


def stage_table(first: DataFrame, docs: DataFrame) -> DataFrame:
    """(stage, rows) from a one-row (raw, nonblank) count and the documents with their ``set``."""
    per_set = docs.agg(F.count(F.lit(1)).alias("deduplicated"),
                       *[F.count_if(F.col("set") == s).alias(s) for s in ("train", "validation", "test")])
    stages = ["raw", "nonblank", "deduplicated", "train", "validation", "test"]
    both = first.unionByName(per_set, allowMissingColumns=True)
    summed = both.agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("long").alias(s) for s in stages])
    return summed.select(F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows"))
                                              for s in stages])).alias("__s")).select("__s.*")


# ----------------------------------------------------------------- preview_rows

PREVIEW_ROWS_SQL = """SELECT row_id, substr(abstract_text, 1, 80) AS text_preview, source_split,
  generated_by, label FROM corpus_rows ORDER BY row_id LIMIT 5"""


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by row_id with the text cut to 80 code points."""
    corpus = tables.corpus_rows(spark, base_dir)
    return (corpus.orderBy("row_id").limit(n)
            .select("row_id", F.substring("abstract_text", 1, 80).alias("text_preview"),
                    "source_split", "generated_by", "label"))


# ----------------------------------------------------------- generator_coverage

GENERATOR_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT source_split, '{g}' AS generator, count(*) AS rows,
  count({g}_generated_abstract) - coalesce(count_if(trim({g}_generated_abstract, ' ') = ''), 0) AS present,
  coalesce(count_if(trim({g}_generated_abstract, ' ') = ''), 0) AS blank,
  count(*) - count({g}_generated_abstract) AS missing
FROM wide_abstracts GROUP BY source_split""" for g in tables.GENERATORS)


def generator_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wide split and generator: rows, present, blank and missing rewrites."""
    wide = tables.wide_abstracts(spark, base_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for g in tables.GENERATORS:
        c = F.col(f"{g}_generated_abstract")
        aggs += [F.count_if(c.isNull()).alias(f"{g}_missing"),
                 F.count_if(c.isNotNull() & (F.trim(c) == "")).alias(f"{g}_blank")]
    per_split = wide.groupBy("source_split").agg(*aggs)
    cells = F.array(*[F.struct(F.lit(g).alias("generator"), F.col(f"{g}_blank").alias("blank"),
                               F.col(f"{g}_missing").alias("missing")) for g in tables.GENERATORS])
    out = per_split.select("source_split", "rows", F.explode(cells).alias("__g"))
    return out.select("source_split", F.col("__g.generator").alias("generator"),
                      F.col("rows").cast("long"),
                      (F.col("rows") - F.col("__g.blank") - F.col("__g.missing")).cast("long").alias("present"),
                      F.col("__g.blank").cast("long").alias("blank"),
                      F.col("__g.missing").cast("long").alias("missing"))


# ------------------------------------------------------ conflicting_label_texts

CONFLICTING_LABEL_TEXTS_SQL = f"""SELECT abstract_text, count(*) AS rows,
  count_if(label = 1) AS human_rows, count_if(label = 0) AS machine_rows, min(row_id) AS min_row_id
FROM corpus_rows WHERE NOT {q.blank('abstract_text')}
GROUP BY abstract_text HAVING count_if(label = 1) > 0 AND count_if(label = 0) > 0"""


def conflicting_label_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts that occur under both labels, with their row counts per label."""
    corpus = co.filter_nonblank(tables.corpus_rows(spark, base_dir).select("row_id", "abstract_text", "label"))
    per_text = corpus.groupBy("abstract_text").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("human_rows"),
        F.count_if(F.col("label") == 0).alias("machine_rows"), F.min("row_id").alias("min_row_id"))
    return per_text.where((F.col("human_rows") > 0) & (F.col("machine_rows") > 0))


# ---------------------------------------------------------------- split_leakage

SPLIT_LEAKAGE_SQL = f"""WITH {q.DOCS_CTE},
p AS (SELECT parent_id, count(DISTINCT {q.split_name('abstract_text')}) AS sets, count(*) AS docs
      FROM docs GROUP BY parent_id)
SELECT count(*) AS parents, count_if(sets > 1) AS leaking_parents,
  coalesce(sum(docs) FILTER (WHERE sets > 1), 0)::BIGINT AS leaking_documents FROM p"""


def split_leakage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many parents would straddle sets if documents were split by their own text."""
    docs = co.documents(tables.corpus_rows(spark, base_dir).select("row_id", "parent_id", "abstract_text"))
    by_text = docs.withColumn("text_set", tx.split_name(tx.md5_bucket("abstract_text")))
    per_parent = by_text.groupBy("parent_id").agg(
        F.count_distinct("text_set").alias("sets"), F.count(F.lit(1)).alias("docs"))
    return per_parent.agg(
        F.count(F.lit(1)).cast("long").alias("parents"),
        F.count_if(F.col("sets") > 1).cast("long").alias("leaking_parents"),
        F.coalesce(F.sum(F.when(F.col("sets") > 1, F.col("docs"))), F.lit(0)).cast("long")
        .alias("leaking_documents"))


# ------------------------------------------------------- ingest_wide_abstracts

LONG_CORPUS_SCHEMA = T.StructType([
    T.StructField("wide_row_id", T.LongType()),
    T.StructField("abstract_text", T.StringType()),
    T.StructField("source_split", T.StringType()),
    T.StructField("generated_by", T.StringType()),
    T.StructField("label", T.LongType()),
])

INGEST_WIDE_ABSTRACTS_SQL = "\nUNION ALL\n".join(
    ["""SELECT row_id AS wide_row_id, original_abstract AS abstract_text, source_split,
  'human' AS generated_by, 1::BIGINT AS label FROM wide_abstracts"""]
    + [f"""SELECT row_id, {g}_generated_abstract, source_split, '{g}', 0::BIGINT FROM wide_abstracts
  WHERE {g}_generated_abstract IS NOT NULL""" for g in tables.GENERATORS])


def ingest_wide_abstracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flatten the wide source into the long raw corpus, store it as Parquet, return the stored table."""
    long = co.flatten_wide(tables.wide_abstracts(spark, base_dir))
    path = fresh_dir(spark, "long_corpus")
    written = files.write_parquet(long, path, mode="overwrite")
    return files.read_back(spark, path, LONG_CORPUS_SCHEMA, expected_rows=written)


def store_merged_splits(spark: SparkSession, splits: dict[str, DataFrame]) -> DataFrame:
    """Join separately stored split tables into the long corpus, store it as Parquet, return the stored table."""
    long = co.merge_splits(splits)
    path = fresh_dir(spark, "merged_splits")
    written = files.write_parquet(long, path, mode="overwrite")
    return files.read_back(spark, path, long.schema, expected_rows=written)


# ---------------------------------------------------------- clean_corpus_store

CLEAN_CORPUS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("abstract_text", T.StringType()),
    T.StructField("source_split", T.StringType()),
    T.StructField("generated_by", T.StringType()),
    T.StructField("abstract_text_clean", T.StringType()),
    T.StructField("label", T.IntegerType()),
])


def clean_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with the fully preprocessed text, label as int (not yet stored)."""
    docs = co.documents(tables.corpus_rows(spark, base_dir).drop("parent_id"))
    clean = co.with_preprocessed(docs, tables.stopwords(spark, base_dir))
    return clean.select("row_id", "abstract_text", "source_split", "generated_by",
                        "abstract_text_clean", F.col("label").cast("int").alias("label"))


def clean_corpus_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the corpus, store it partitioned by label, and return the table read back.

    The read-back row count is checked against the rows observed during the write.
    """
    path = fresh_dir(spark, "clean_corpus")
    written = files.write_partitioned(clean_corpus(spark, base_dir), path, "label")
    stored = files.read_back(spark, path, CLEAN_CORPUS_SCHEMA, expected_rows=written)
    return stored.select("row_id", "abstract_text", "source_split", "generated_by", "label",
                         "abstract_text_clean")


# --------------------------------------------------------------- storage_audit

STORAGE_AUDIT_ROWS_SQL = f"""WITH {q.DOCS_CTE}
SELECT label::INTEGER AS label, count(*) AS rows FROM docs GROUP BY label"""


def storage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the documents partitioned by label, then report rows, data files and bytes per label."""
    docs = co.documents(tables.corpus_rows(spark, base_dir))
    path = fresh_dir(spark, "dedup_corpus")
    files.write_partitioned(docs, path, "label")
    audit = files.partition_audit(spark, path, "label")
    return audit.select(F.col("label").cast("int").alias("label"), "rows", "files", "bytes")


# --------------------------------------------------------- export_jsonl_shards

EXPORT_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("abstract_text", T.StringType()),
    T.StructField("abstract_text_clean", T.StringType()),
    T.StructField("label", T.IntegerType()),
])


def export_jsonl_shards(spark: SparkSession, base_dir: str, max_records: int = 10) -> DataFrame:
    """Export the test documents with clean text as JSON Lines, at most ``max_records`` per file.

    Returns the files read back under the declared schema; fails if any file
    holds more than the cap.
    """
    corpus = tables.corpus_rows(spark, base_dir)
    docs = co.with_split(co.documents(corpus)).where(F.col("set") == "test")
    clean = co.with_preprocessed(docs, tables.stopwords(spark, base_dir))
    out = clean.select("row_id", "abstract_text", "abstract_text_clean", F.col("label").cast("int"))
    path = fresh_dir(spark, "jsonl_export")
    written = files.export_jsonl(out, path, max_records)
    biggest = files.file_record_counts(spark, path, EXPORT_SCHEMA).agg(F.max("records")).first()[0]
    if biggest is not None and biggest > max_records:
        raise RuntimeError(f"an exported file holds {biggest} records, above {max_records}")
    back = files.read_jsonl(spark, path, EXPORT_SCHEMA)
    if written and back.count() != written:
        raise RuntimeError("exported and read-back record counts differ")
    return back
