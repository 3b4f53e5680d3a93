"""Corpus reshaping and cleaning: flatten, filter, deduplicate, split, preprocess.

All operators are ``DataFrame -> DataFrame`` with column names as parameters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.functions import text as tx
from qalam.functions.isri import stem_text
from qalam.functions.stopwords import drop_listed, stop_word_list
from qalam.sources.tables import GENERATORS


def spread(df: DataFrame, partitions: int | None, key_col: str = "row_id") -> DataFrame:
    """Hash-spread rows over ``partitions`` before per-row Python work; None leaves them as they are."""
    return df.repartition(partitions, key_col) if partitions else df


def filter_nonblank(df: DataFrame, text_col: str = "abstract_text") -> DataFrame:
    """Drop rows whose text is null or empty after trimming U+0020 spaces."""
    return df.where(~tx.is_blank(text_col))


def dedup_exact(df: DataFrame, text_col: str = "abstract_text", id_col: str = "row_id") -> DataFrame:
    """One row per distinct text, compared exactly: the row with the lowest id.

    The aggregate is ``min(struct(id, ...))``, which Spark computes partially
    on the map side: a text repeated on many rows (a stock sentence that makes
    up a large share of the corpus) collapses to one row per input partition
    before the shuffle, so no reducer receives the hot key's rows.

    A struct minimum is a sort-based aggregate.  A 64-bit hash of the text
    leads the grouping key so the sort compares almost-unique 8-byte
    prefixes; texts that open with the same words would otherwise tie on
    the string prefix and fall back to full string comparisons.  The text
    itself stays in the key, so equal hashes of different texts stay apart.
    """
    others = [c for c in df.columns if c not in (text_col, id_col)]
    kept = df.groupBy(F.xxhash64(text_col).alias("__text_hash"), text_col).agg(
        F.min(F.struct(id_col, *others)).alias("__kept"))
    return kept.select(*[F.col(f"__kept.{c}").alias(c) if c != text_col else F.col(text_col)
                         for c in df.columns])


def documents(corpus: DataFrame, text_col: str = "abstract_text", id_col: str = "row_id") -> DataFrame:
    """The modelling documents: non-blank rows, one per exact text, lowest id kept."""
    return dedup_exact(filter_nonblank(corpus, text_col), text_col, id_col)


def with_split(df: DataFrame, key_col: str = "parent_id", out_col: str = "set",
               seed: str = "42") -> DataFrame:
    """Add train / validation / test (70/15/15) from a seeded MD5 bucket of ``key_col``.

    Hashing the parent abstract keeps a human text and its rewrites on one
    side; the result does not depend on partitioning or row order.
    """
    return df.withColumn(out_col, tx.split_name(tx.md5_bucket(key_col, seed)))


def flatten_wide(wide: DataFrame, generators: tuple[str, ...] = GENERATORS,
                 id_col: str = "row_id", carried: tuple[str, ...] = ()) -> DataFrame:
    """Wide source to long corpus.

    Emits the human text of every wide row (label 1), even when it is null,
    and one label-0 row per generator column that exists and is not null.
    Texts are copied exactly.  Columns: wide_row_id, abstract_text,
    source_split, generated_by, label; ``carried`` ones follow the first.
    """
    present = [g for g in generators if f"{g}_generated_abstract" in wide.columns]
    cols = {"human": "original_abstract", **{g: f"{g}_generated_abstract" for g in present}}
    long = wide.select(
        F.col(id_col).alias("wide_row_id"), "source_split", *carried,
        F.explode(F.array(*[F.struct(F.lit(name).alias("generated_by"), F.col(c).alias("abstract_text"))
                            for name, c in cols.items()])).alias("__v"))
    long = long.where((F.col("__v.generated_by") == "human") | F.col("__v.abstract_text").isNotNull())
    return long.select(
        "wide_row_id", *carried, F.col("__v.abstract_text").alias("abstract_text"), "source_split",
        F.col("__v.generated_by").alias("generated_by"),
        F.when(F.col("__v.generated_by") == "human", F.lit(1)).otherwise(F.lit(0)).cast("long").alias("label"))


def merge_splits(splits: dict[str, DataFrame], generators: tuple[str, ...] = GENERATORS) -> DataFrame:
    """Separately stored wide tables, by split name, as one long corpus.

    Columns are matched by name, and a generator column that a table lacks
    acts like one full of nulls.  Columns: those of ``flatten_wide`` and
    abstract_id, which links a human text to its rewrites across splits.
    """
    tagged = [flatten_wide(wide.withColumn("source_split", F.lit(name)), generators, carried=("abstract_id",))
              for name, wide in splits.items()]
    return reduce(DataFrame.unionByName, tagged)


def with_clean_words(df: DataFrame, stop_df: DataFrame, text_col: str = "abstract_text",
                     out_col: str = "words") -> DataFrame:
    """Add the normalized words of the text minus the stop list; '' words included.

    A text with no words, or stop words only, gives [''].
    """
    words = tx.space_words(tx.normalize_arabic(text_col))
    return df.withColumn(out_col, drop_listed(words, stop_word_list(stop_df)))


def with_preprocessed(df: DataFrame, stop_df: DataFrame, text_col: str = "abstract_text",
                      out_col: str = "abstract_text_clean") -> DataFrame:
    """Add the fully preprocessed text: normalized, stop words dropped, ISRI-stemmed.

    Everything but the per-word stemming is a native expression; the stemmer
    sees the already shortened word list joined by single spaces.
    """
    nostop = with_clean_words(df, stop_df, text_col, "__kept")
    nostop = nostop.withColumn("__nostop", F.array_join("__kept", " "))
    return nostop.withColumn(out_col, stem_text("__nostop")).drop("__kept", "__nostop")
