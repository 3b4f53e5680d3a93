"""The corpus profiling report: one long table of every headline statistic.

The report stacks counts, shares, nulls, duplicates, lengths, type-token
ratios, vocabulary and top words as rows of (section, item, label, value),
so a reader gets them in one place.

Computed section by section from the raw tables, the report would read the
text column eight times and deduplicate the corpus three times.  Instead it
reads the text twice and writes two tables under a fresh folder of the
shared checkpoint folder:

* ``rows``: one narrow row per corpus row, with the non-text columns, the
  null and blank flags, the blank text itself (short by definition), and the
  text's characters, white-space pieces and type-token ratio;
* ``docs``: the deduplicated documents with their split and clean words.

Every section is then a map-side combined aggregate over one of them.  The
distinct raw texts are the documents plus the distinct blank values, since
the documents hold exactly one row per distinct non-blank text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.functions import text as tx
from qalam.operators import corpus as co
from qalam.operators import profile as pr
from qalam.plans import corpus_jobs as cj
from qalam.plans import profile_jobs as pj
from qalam.session import fresh_dir
from qalam.sources import files, tables

REPORT_COLS = ["section", "item", "label", "value"]


def _rows(df: DataFrame, section: str, item, label, value) -> DataFrame:
    def col(x):
        return F.lit(x) if x is None or isinstance(x, str) and not x.startswith("@") else F.col(x[1:])
    return df.select(F.lit(section).alias("section"), col(item).cast("string").alias("item"),
                     col(label).cast("int").alias("label"), col(value).cast("double").alias("value"))


def _melt(df: DataFrame, section: str, columns: list[str], label: str | None = None) -> DataFrame:
    """One row per named column of a small aggregate."""
    cells = F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    keep = [F.col(label).cast("int").alias("label")] if label else [F.lit(None).cast("int").alias("label")]
    out = df.select(*keep, F.explode(cells).alias("__c"))
    return out.select(F.lit(section).alias("section"), F.col("__c.item").alias("item"), "label",
                      F.col("__c.value").alias("value"))


def _profile_rows(corpus: DataFrame) -> DataFrame:
    text = F.col("abstract_text")
    blank = tx.is_blank(text)
    return corpus.select(
        "row_id", "parent_id", "source_split", "generated_by", "label",
        text.isNull().alias("text_null"), blank.alias("blank"), F.when(blank, text).alias("blank_text"),
        F.char_length(text).alias("chars"), tx.whitespace_pieces(text).alias("pieces"),
        tx.type_token_ratio(text).alias("ttr"))


def _profile_docs(corpus: DataFrame, stop_df: DataFrame) -> DataFrame:
    docs = co.with_split(co.documents(corpus.select("row_id", "parent_id", "abstract_text", "label")))
    words = co.with_clean_words(docs, stop_df, out_col="words")
    return words.select("label", "set", "words")


def corpus_eda_report(spark: SparkSession, base_dir: str, top_k: int = 20) -> DataFrame:
    """Profile of the raw and cleaned corpus as (section, item, label, value) rows."""
    corpus = tables.corpus_rows(spark, base_dir)
    root = fresh_dir(spark, "corpus_report")
    files.write_parquet(_profile_rows(corpus), f"{root}/rows")
    files.write_parquet(_profile_docs(corpus, tables.stopwords(spark, base_dir)), f"{root}/docs")
    rows = spark.read.parquet(f"{root}/rows")
    docs = spark.read.parquet(f"{root}/docs")

    first = rows.agg(F.count(F.lit(1)).alias("raw"), F.count_if(~F.col("blank")).alias("nonblank"))
    stages = cj.stage_table(first, docs)
    nulls = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ("row_id", "parent_id")],
                     F.count_if(F.col("text_null")).alias("abstract_text"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in ("source_split", "generated_by", "label")])
    parts = [rows.agg(F.count(F.lit(1)).alias("rows")),
             docs.agg(F.count(F.lit(1)).alias("docs")),
             rows.where("blank").groupBy("blank_text").count().agg(F.count(F.lit(1)).alias("blanks"))]
    summed = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "docs", "blanks")])
    dups = summed.select("rows", (F.col("docs") + F.col("blanks")).alias("distinct_texts")).withColumn(
        "duplicates", F.col("rows") - F.col("distinct_texts"))
    lengths = pr.length_summary(rows.where(~F.col("text_null")), "label", "chars", "pieces")
    ttr = rows.groupBy("label").agg(F.round(F.avg("ttr"), 4).alias("mean_ttr"))
    label_words = pr.word_counts(docs, "words", ["label"])
    freq = label_words.groupBy("word").agg(F.sum("count").alias("count"))

    sections = [
        _rows(stages, "stage_rows", "@stage", None, "@rows"),
        _rows(pj.label_counts_of(rows), "label_rows", "@class_name", "@label", "@rows"),
        _rows(pj.class_distribution_of(rows), "class_share_pct", "@generated_by", "@label", "@percentage"),
        _rows(pr.with_share_of_total(pj.source_distribution_of(rows), "rows", "percentage"),
              "split_share_pct", "@source_split", None, "@percentage"),
        _melt(nulls, "nulls", ["row_id", "parent_id", "abstract_text", "source_split", "generated_by", "label"]),
        _melt(dups, "duplicates", ["rows", "distinct_texts", "duplicates"]),
        _melt(lengths, "raw_length", ["avg_chars", "std_chars", "min_chars", "max_chars", "avg_words"],
              label="label"),
        _rows(ttr, "mean_ttr", "mean_ttr", "@label", "@mean_ttr"),
        _melt(pj.vocabulary_of(freq), "vocabulary", ["vocabulary", "hapax", "hapax_pct"]),
        _rows(pj.top_words_of(label_words, top_k), "top_words", "@word", "@label", "@count"),
    ]
    return reduce(DataFrame.unionByName, sections).select(*REPORT_COLS)
