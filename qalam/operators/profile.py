"""Corpus profiling aggregates: counts, shares, histograms, densities, top words.

Aggregates run as partial (map-side) plus final aggregation, so hot keys
collapse before the shuffle.  Steps that need a total or a per-group
statistic join a small aggregate back on a key rather than pulling values to
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalam.functions import text as tx


def count_by(df: DataFrame, *cols: str, name: str = "rows") -> DataFrame:
    """Rows per value of ``cols``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def with_share_of_total(counts: DataFrame, count_col: str, out_col: str, scale: float = 100.0,
                        decimals: int = 2) -> DataFrame:
    """Add each count's share of the column total, rounded half up.

    ``counts`` is an aggregate with one row per group, so the total is an
    unpartitioned window over few rows.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(out_col, F.round(F.lit(scale) * F.col(count_col) / total, decimals))


def null_profile(df: DataFrame) -> DataFrame:
    """One row: the number of nulls in every column, under the column's name."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def duplicate_count(df: DataFrame, text_col: str = "abstract_text") -> DataFrame:
    """rows, distinct_texts (null counted as one value) and rows - distinct_texts."""
    per_text = df.groupBy(text_col).agg(F.count(F.lit(1)).alias("n"))
    out = per_text.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_texts"))
    out = out.select(F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                     F.col("distinct_texts").cast("long"))
    return out.withColumn("duplicates", F.col("rows") - F.col("distinct_texts"))


def length_stats(df: DataFrame, group_col: str = "label", text_col: str = "abstract_text") -> DataFrame:
    """Per group, over non-null texts: mean, sample std, min, max code points and mean pieces."""
    sized = df.where(F.col(text_col).isNotNull()).select(
        group_col, F.char_length(text_col).alias("chars"), tx.whitespace_pieces(text_col).alias("pieces"))
    return length_summary(sized, group_col, "chars", "pieces")


def length_summary(df: DataFrame, group_col: str, chars_col: str, pieces_col: str) -> DataFrame:
    """Per group: mean, sample std, min, max of ``chars_col`` and mean of ``pieces_col``."""
    chars, pieces = F.col(chars_col), F.col(pieces_col)
    return (df.groupBy(group_col)
            .agg(F.round(F.avg(chars), 2).alias("avg_chars"),
                 F.round(F.stddev_samp(chars), 2).alias("std_chars"),
                 F.min(chars).cast("int").alias("min_chars"),
                 F.max(chars).cast("int").alias("max_chars"),
                 F.round(F.avg(pieces), 2).alias("avg_words")))


def with_style(df: DataFrame, text_col: str = "abstract_text") -> DataFrame:
    """Add chars, punct_ratio and ttr of the raw text."""
    return df.withColumns({
        "chars": tx.char_count(text_col),
        "punct_ratio": tx.unique_punct_ratio(text_col),
        "ttr": tx.type_token_ratio(text_col),
    })


def style_means(docs: DataFrame, group_cols: list[str], text_col: str = "abstract_text") -> DataFrame:
    """Per group: documents and unrounded means of chars, punct ratio and TTR."""
    styled = with_style(docs.select(*group_cols, text_col), text_col)
    return (styled.groupBy(*group_cols)
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.avg("chars").alias("mean_chars"),
                 F.avg("punct_ratio").alias("mean_punct_ratio"),
                 F.avg("ttr").alias("mean_ttr")))


def equal_width_histogram(df: DataFrame, group_col: str, value_col: str, bins: int = 40) -> DataFrame:
    """Histogram of ``value_col`` in ``bins`` equal bins over each group's own range.

    Bin b spans lo + (b-1)(hi-lo)/bins to lo + b(hi-lo)/bins; the maximum
    falls in the last bin.  All bins are listed, empty ones with 0.  A group
    whose values are all equal gets one bin holding all its rows.  Rows are
    counted per distinct value before they meet their group's range.
    """
    df = df.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("rows"))
    ranges = df.groupBy(group_col).agg(F.min(value_col).alias("lo"), F.max(value_col).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = (df.join(ranges, group_col)
              .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(1))
                          .otherwise(F.least(F.floor(F.lit(bins) * (F.col(value_col) - F.col("lo"))
                                                     / (F.col("hi") - F.col("lo"))) + 1, F.lit(bins)))
                          .cast("int")))
    counts = binned.groupBy(group_col, "bin").agg(F.sum("rows").alias("rows"))
    grid = (ranges.withColumn("bin", F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1)))
                                               .otherwise(F.sequence(F.lit(1), F.lit(bins)))))
            .withColumn("bin_lo", F.when(F.col("hi") == F.col("lo"), F.col("lo"))
                        .otherwise(F.col("lo") + (F.col("bin") - 1) * width))
            .withColumn("bin_hi", F.when(F.col("hi") == F.col("lo"), F.col("hi"))
                        .otherwise(F.col("lo") + F.col("bin") * width)))
    out = grid.join(counts, [group_col, "bin"], "left")
    return out.select(group_col, F.col("bin").cast("int"), F.col("bin_lo").cast("double"),
                      F.col("bin_hi").cast("double"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def gaussian_kde(values: DataFrame, group_col: str, value_col: str, weight_col: str,
                 points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an even grid, with Scott's bandwidth.

    ``values`` holds distinct values with their multiplicity (``weight_col``),
    so the work is (distinct values x grid points), not (rows x points).  With
    n values and sample standard deviation s > 0: h = s * n^(-1/5); the grid
    runs from min - 3h to max + 3h; density(x) = sum w * phi((x - v)/h) / (n h).
    Groups with s = 0 or a single value give no rows.
    """
    w = F.col(weight_col).cast("double")
    v = F.col(value_col).cast("double")
    first = (values.groupBy(group_col)
             .agg(F.sum(w).alias("n"), (F.sum(w * v) / F.sum(w)).alias("mean"),
                  F.min(v).alias("vmin"), F.max(v).alias("vmax")))
    spread = (values.join(first.select(group_col, "mean"), group_col).groupBy(group_col)
              .agg(F.sum(w * (v - F.col("mean")) * (v - F.col("mean"))).alias("ss")))
    stats = (first.join(spread, group_col)
             .withColumn("sd", F.sqrt(F.try_divide(F.col("ss"), F.col("n") - 1)))
             .where((F.col("n") > 1) & (F.col("sd") > 0))
             .withColumn("h", F.col("sd") * F.pow(F.col("n"), F.lit(-0.2))))
    grid = (stats.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
            .withColumn("x", F.col("vmin") - 3 * F.col("h") + (F.col("point") - 1)
                        * (F.col("vmax") - F.col("vmin") + 6 * F.col("h")) / F.lit(points - 1)))
    pairs = values.select(group_col, v.alias("v"), w.alias("w")).join(
        grid.select(group_col, "point", "x", "n", "h"), group_col)
    z = (F.col("x") - F.col("v")) / F.col("h")
    kernel = F.col("w") * F.exp(F.lit(-0.5) * z * z) / F.lit((2 * 3.141592653589793) ** 0.5)
    dens = pairs.groupBy(group_col, "point").agg(
        F.first("x").alias("x"), (F.sum(kernel) / (F.first("n") * F.first("h"))).alias("density"))
    return dens.select(group_col, F.col("point").cast("int"), F.col("x").cast("double"),
                       F.col("density").cast("double"))


def word_counts(words: DataFrame, words_col: str, group_cols: list[str] | None = None,
                keep_empty: bool = False) -> DataFrame:
    """Occurrences of each word (per group) over an array column of words."""
    group_cols = group_cols or []
    exploded = words.select(*group_cols, F.explode(words_col).alias("word"))
    if not keep_empty:
        exploded = exploded.where(F.col("word") != F.lit(""))
    return exploded.groupBy(*group_cols, "word").agg(F.count(F.lit(1)).alias("count"))


def top_k(counts: DataFrame, k: int, order: list[Column], group_cols: list[str] | None = None,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (per group), numbered from 1.

    Without groups this plans as a take-ordered (per-partition top k, then a
    merge of k rows per partition).  With groups Spark inserts a partial
    window group limit before the shuffle, so each group's task receives at
    most k rows per input partition however large the group is.
    """
    if not group_cols:
        ranked = counts.orderBy(*order).limit(k)
        return ranked.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return counts.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
