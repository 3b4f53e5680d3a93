"""Classifier evaluation over scored rows: confusion counts, F1, exact ROC and AUC.

Every metric is an aggregate over a table of (group..., label, score,
prediction) rows, so stored scores of any model can be evaluated without the
model, and the results can be checked exactly.

Exact ROC curves need running sums over scores in descending order.  An
unpartitioned window would send every distinct score of a model to one task,
so the running sums are taken in three steps that each stay bounded:

1. rows are counted per (group, distinct score) -- map-side partial
   aggregation collapses repeated scores;
2. distinct scores are cut into ranges by approximate quantiles, so each
   window partition (group, range) holds a slice of the scores.  Unless a
   caller fixes the number of ranges, it grows with the number of distinct
   scores, one for each ``SCORES_PER_RANGE`` of them;
3. per-range totals (at most ``buckets`` rows per group) give each range the
   counts of all ranges above it, which are added to the running sums inside
   the range.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct scores that one range of an exact ROC aims at.
SCORES_PER_RANGE = 1_000_000


def _is(c: str, value: int):
    return (F.col(c) == F.lit(value)).cast("long")


def confusion_counts(preds: DataFrame, group_cols: list[str], label_col: str = "label",
                     pred_col: str = "prediction") -> DataFrame:
    """Rows per (group, label, prediction) for labels and predictions in {0, 1}, zero-filled."""
    sums = preds.groupBy(*group_cols).agg(
        *[F.sum(((F.col(label_col) == lab) & (F.col(pred_col) == prd)).cast("long")).alias(f"c{lab}{prd}")
          for lab in (0, 1) for prd in (0, 1)])
    cells = F.array(*[F.struct(F.lit(lab).alias("label"), F.lit(prd).alias("prediction"),
                               F.col(f"c{lab}{prd}").alias("rows")) for lab in (0, 1) for prd in (0, 1)])
    out = sums.select(*group_cols, F.explode(cells).alias("__c"))
    return out.select(*group_cols, F.col("__c.label").cast("int").alias("label"),
                      F.col("__c.prediction").cast("int").alias("prediction"),
                      F.coalesce(F.col("__c.rows"), F.lit(0)).cast("long").alias("rows"))


def confusion_matrix(preds: DataFrame, group_cols: list[str], label_col: str = "label",
                     pred_col: str = "prediction") -> DataFrame:
    """One row per group and true label 0 and 1, with pred_0 and pred_1 counts."""
    counts = confusion_counts(preds, group_cols, label_col, pred_col)
    return (counts.groupBy(*group_cols, "label")
            .agg(F.sum(F.when(F.col("prediction") == 0, F.col("rows")).otherwise(0)).cast("long").alias("pred_0"),
                 F.sum(F.when(F.col("prediction") == 1, F.col("rows")).otherwise(0)).cast("long").alias("pred_1")))


def classification_metrics(preds: DataFrame, group_cols: list[str], label_col: str = "label",
                           pred_col: str = "prediction") -> DataFrame:
    """Per group: rows, accuracy and class-weighted F1 of binary predictions.

    Weighted F1 is sum over classes c in the labels of (rows with label c /
    rows) * 2 TP_c / (2 TP_c + FP_c + FN_c), a fraction with a zero
    denominator counting 0.
    """
    lab1, lab0 = F.col(label_col) == 1, F.col(label_col) == 0
    pr1, pr0 = F.col(pred_col) == 1, F.col(pred_col) == 0
    agg = preds.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col(label_col) == F.col(pred_col)).cast("long")).alias("correct"),
        F.sum((lab1 & pr1).cast("long")).alias("tp"), F.sum((lab0 & pr1).cast("long")).alias("fp"),
        F.sum((lab1 & pr0).cast("long")).alias("fn"), F.sum((lab0 & pr0).cast("long")).alias("tn"),
        F.sum(lab1.cast("long")).alias("n1"), F.sum(lab0.cast("long")).alias("n0"))

    def f1(tp, fp, fn):
        return F.coalesce(F.try_divide(2 * F.col(tp), 2 * F.col(tp) + F.col(fp) + F.col(fn)), F.lit(0.0))

    weighted = (F.col("n1") * f1("tp", "fp", "fn") + F.col("n0") * f1("tn", "fn", "fp")) / F.col("rows")
    return agg.select(*group_cols, "rows", "correct",
                      (F.col("correct") / F.col("rows")).alias("accuracy"),
                      weighted.cast("double").alias("f1_score"))


def _score_cuts(counts: DataFrame, score_col: str, buckets: int | None) -> list[float]:
    """Increasing cut points that split the distinct scores into ranges of about equal count.

    ``buckets`` sets the number of ranges; None means one per ``SCORES_PER_RANGE`` distinct scores.
    """
    ranges = buckets or -(-counts.count() // SCORES_PER_RANGE)
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    cuts = counts.agg(F.percentile_approx(score_col, probs, 4 * ranges)).first()[0]
    return sorted({c for c in cuts or [] if c is not None})


def bucketed_score_counts(preds: DataFrame, group_cols: list[str], label_col: str = "label",
                          score_col: str = "score", buckets: int | None = None) -> DataFrame:
    """(group, score) rows with pos / neg counts and the score range index ``bucket``.

    Higher scores fall in higher ranges.  With ``buckets`` None the number of
    ranges follows the number of distinct (group, score) rows.
    """
    counts = preds.groupBy(*group_cols, F.col(score_col).cast("double").alias("score")).agg(
        F.sum(_is(label_col, 1)).alias("pos"), F.sum(_is(label_col, 0)).alias("neg"))
    cuts = _score_cuts(counts, "score", buckets)
    if not cuts:
        return counts.withColumn("bucket", F.lit(0))
    bucketizer = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="score", outputCol="bucket", handleInvalid="keep")
    return bucketizer.transform(counts).withColumn("bucket", F.col("bucket").cast("int"))


def roc_points(preds: DataFrame, group_cols: list[str], label_col: str = "label",
               score_col: str = "score", buckets: int | None = None) -> DataFrame:
    """One row per group and distinct score, from the highest score down.

    Columns: group..., point (1, 2, ... in descending score order), score,
    pos, neg (rows at exactly this score), tp, fp (rows scoring >= score),
    P, N (group totals).
    """
    counts = bucketed_score_counts(preds, group_cols, label_col, score_col, buckets)
    totals = counts.groupBy(*group_cols, "bucket").agg(
        F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"), F.count(F.lit(1)).alias("b_n"))
    above = Window.partitionBy(*group_cols).orderBy(F.desc("bucket")).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = totals.select(
        *group_cols, "bucket",
        F.coalesce(F.sum("b_pos").over(above), F.lit(0)).alias("o_pos"),
        F.coalesce(F.sum("b_neg").over(above), F.lit(0)).alias("o_neg"),
        F.coalesce(F.sum("b_n").over(above), F.lit(0)).alias("o_n"),
        F.sum("b_pos").over(whole).alias("P"), F.sum("b_neg").over(whole).alias("N"))
    running = Window.partitionBy(*group_cols, "bucket").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = counts.join(offsets, [*group_cols, "bucket"]).select(
        *group_cols, "score", "pos", "neg", "P", "N",
        (F.col("o_n") + F.row_number().over(
            Window.partitionBy(*group_cols, "bucket").orderBy(F.desc("score")))).cast("int").alias("point"),
        (F.col("o_pos") + F.sum("pos").over(running)).alias("tp"),
        (F.col("o_neg") + F.sum("neg").over(running)).alias("fp"))
    return ranked


def roc_curve(preds: DataFrame, group_cols: list[str], label_col: str = "label",
              score_col: str = "score", buckets: int | None = None) -> DataFrame:
    """ROC points per group: point 0 at the origin with a null threshold, then one per distinct score.

    tpr = positives scoring >= threshold / P and fpr likewise over N; a rate
    with a zero denominator is null.
    """
    pts = roc_points(preds, group_cols, label_col, score_col, buckets)
    curve = pts.select(*group_cols, "point", F.col("score").alias("threshold"),
                       F.try_divide(F.col("fp"), F.col("N")).alias("fpr"),
                       F.try_divide(F.col("tp"), F.col("P")).alias("tpr"))
    origin = (pts.groupBy(*group_cols).agg(F.max("P").alias("P"), F.max("N").alias("N"))
              .select(*group_cols, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                      F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                      F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr")))
    return origin.unionByName(curve).select(
        *group_cols, F.col("point").cast("int"), F.col("threshold").cast("double"),
        F.col("fpr").cast("double"), F.col("tpr").cast("double"))


def pair_share(wins: Column, positives: Column, negatives: Column) -> Column:
    """``wins`` as a share of all (positive, negative) pairs, whose number may exceed 64 bits."""
    return F.try_divide(wins.cast("double"), positives.cast("double") * negatives.cast("double"))


def exact_auc(preds: DataFrame, group_cols: list[str], label_col: str = "label",
              score_col: str = "score", buckets: int | None = None) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ranked correctly, ties half.

    Equal to the trapezoid area under ``roc_curve``; null when a class is absent.
    """
    pts = roc_points(preds, group_cols, label_col, score_col, buckets)
    wins = F.col("neg").cast("double") * (F.col("tp") - F.col("pos") + F.col("pos") / 2.0)
    return pts.groupBy(*group_cols).agg(
        pair_share(F.sum(wins), F.max("P"), F.max("N")).alias("auc"))


def binned_auc(preds: DataFrame, group_cols: list[str], label_col: str = "label",
               score_col: str = "score", bins: int = 1000) -> DataFrame:
    """Approximate AUC with scores grouped into at most ``bins`` ordered score ranges.

    Scores in one range count as tied.  This is the down-sampled curve a
    binned evaluator reports; the error shrinks as ranges get finer.
    """
    counts = bucketed_score_counts(preds, group_cols, label_col, score_col, bins)
    per_bin = counts.groupBy(*group_cols, "bucket").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    above = Window.partitionBy(*group_cols).orderBy(F.desc("bucket")).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    ranked = per_bin.select(*group_cols, "pos", "neg",
                            F.coalesce(F.sum("pos").over(above), F.lit(0)).alias("pos_above"),
                            F.sum("pos").over(whole).alias("P"), F.sum("neg").over(whole).alias("N"))
    wins = F.col("neg").cast("double") * (F.col("pos_above") + F.col("pos") / 2.0)
    return ranked.groupBy(*group_cols).agg(
        pair_share(F.sum(wins), F.max("P"), F.max("N")).alias("auc"))


def threshold_metrics(preds: DataFrame, group_cols: list[str], thresholds: list[float],
                      label_col: str = "label", score_col: str = "score") -> DataFrame:
    """Accuracy, TPR and FPR per group when predicting 1 for score > t, for each threshold t.

    One pass with conditional sums for all thresholds, then one row per threshold.
    """
    lab1 = F.col(label_col) == 1
    lab0 = F.col(label_col) == 0
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.sum(lab1.cast("long")).alias("n_pos"),
            F.sum(lab0.cast("long")).alias("n_neg")]
    for i, t in enumerate(thresholds):
        hit = F.col(score_col) > F.lit(t)
        aggs += [F.sum(((hit & lab1) | (~hit & lab0)).cast("long")).alias(f"ok{i}"),
                 F.sum((hit & lab1).cast("long")).alias(f"tp{i}"),
                 F.sum((hit & lab0).cast("long")).alias(f"fp{i}")]
    wide = preds.groupBy(*group_cols).agg(*aggs)
    per_t = F.array(*[F.struct(F.lit(float(t)).alias("threshold"),
                               (F.col(f"ok{i}") / F.col("n_rows")).alias("accuracy"),
                               F.try_divide(F.col(f"tp{i}"), F.col("n_pos")).alias("tpr"),
                               F.try_divide(F.col(f"fp{i}"), F.col("n_neg")).alias("fpr"))
                      for i, t in enumerate(thresholds)])
    out = wide.select(*group_cols, F.explode(per_t).alias("__t"))
    return out.select(*group_cols, *[F.col(f"__t.{c}").cast("double").alias(c)
                                     for c in ("threshold", "accuracy", "tpr", "fpr")])
