"""How far stored detector scores can be relied on: intervals, safe thresholds, true probabilities, a joint verdict."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.operators import evaluation as ev
from qalam.operators.resampling import resampled_auc
from qalam.session import fresh_dir
from qalam.sources import files, tables

ALONE = "none"
INTERVAL = (0.025, 0.975)
FLAGGED_HUMANS_PERCENT = 1

FLAG_THRESHOLD_SQL = f"""WITH v AS (SELECT model, score, sum(label) OVER (PARTITION BY model ORDER BY score) AS flagged,
    sum(label) OVER (PARTITION BY model) AS humans FROM predictions WHERE eval_set = 'validation'),
t AS (SELECT model, max(score) AS threshold FROM v WHERE humans > 0 AND 100 * flagged <= {FLAGGED_HUMANS_PERCENT} * humans GROUP BY model)
SELECT model, any_value(threshold), count_if(eval_set = 'test' AND label = 1), count_if(eval_set = 'test' AND label = 1 AND score <= threshold),
  count_if(eval_set = 'test' AND label = 0), count_if(eval_set = 'test' AND label = 0 AND score <= threshold)
FROM predictions LEFT JOIN t USING (model) GROUP BY model"""


def auc_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC of every detector and the difference between any two, each with a 95 percent interval.

    The interval shows where the figure would lie with other abstracts: these are
    drawn anew, each with all its texts and for all detectors alike.
    """
    predictions = tables.predictions(spark, base_dir)
    parents = tables.corpus_rows(spark, base_dir).select("row_id", F.col("parent_id").alias("cluster"))
    drawn = resampled_auc(predictions.join(parents, "row_id"), ["eval_set", "model"])
    path = fresh_dir(spark, "auc_intervals")
    files.write_parquet(drawn, path)
    drawn = spark.read.schema(drawn.schema).parquet(path)

    def compared(aucs: DataFrame, on: list[str]) -> DataFrame:
        """Each detector's AUC, and how far it is ahead of each that follows by name."""
        other = aucs.select(*on, F.col("model").alias("versus"), F.col("auc").alias("other"))
        pairs = aucs.join(other, on).where("model < versus").select(*on, "model", "versus", (F.col("auc") - F.col("other")).alias("estimate"))
        return aucs.select(*on, "model", F.lit(ALONE).alias("versus"), F.col("auc").alias("estimate")).union(pairs)

    key = ["eval_set", "model", "versus"]
    limits = compared(drawn, ["eval_set", "draw"]).groupBy(*key).agg(*[F.percentile("estimate", F.lit(at)).alias(name) for name, at in zip(("low", "high"), INTERVAL, strict=True)])
    return compared(ev.exact_auc(predictions, ["eval_set", "model"]), ["eval_set"]).join(limits, key, "left")


def flag_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per detector, the highest score to flag at that wrongs at most one human validation text in a hundred.

    A text is flagged as machine-written when its score is at most the threshold.
    The counts show what that threshold does to the test texts.
    """
    predictions = tables.predictions(spark, base_dir)
    points = ev.roc_points(predictions.where("eval_set = 'validation'"), ["model"])
    wronged = F.col("P") - F.col("tp") + F.col("pos")
    chosen = points.where((F.col("P") > 0) & (100 * wronged <= FLAGGED_HUMANS_PERCENT * F.col("P"))).groupBy("model").agg(F.max("score").alias("threshold"))
    tested, flagged = F.col("eval_set") == "test", F.col("score") <= F.col("threshold")
    count = lambda label, *more: F.count_if(reduce(lambda a, b: a & b, more, tested & (F.col("label") == label)))
    return predictions.join(chosen, "model", "left").groupBy("model").agg(
        F.max("threshold").alias("threshold"), count(1).alias("human_texts"), count(1, flagged).alias("human_flagged"),
        count(0).alias("machine_texts"), count(0, flagged).alias("machine_flagged"))


def calibrated_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every test prediction with the probability that its text is human, whatever scale the detector scores on.

    Each detector's scores are mapped by the rising function that fits its
    validation labels best.  Without validation rows there is no probability.
    """
    predictions = tables.predictions(spark, base_dir)
    known = predictions.where("eval_set = 'validation'").groupBy("model", "score").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    test = predictions.where("eval_set = 'test'").select("pred_id", "model", "row_id", "score")
    fit = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight", predictionCol="probability")
    fitted = sorted(row[0] for row in known.select("model").distinct().collect())
    mapped = [fit.fit(known.where(F.col("model") == name)).transform(test.where(F.col("model") == name)) for name in fitted]
    return reduce(DataFrame.unionByName, mapped, test.where(~F.col("model").isin(fitted)).withColumn("probability", F.lit(None).cast("double")))


def combine_detectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """One verdict on every test text from all detectors' scores, weighted as the validation texts suggest.

    Only texts that every detector has scored take part.  The combined model is
    saved, and the saved copy gives the scores.
    """
    predictions = tables.predictions(spark, base_dir)
    names = sorted(row[0] for row in predictions.select("model").distinct().collect())
    scores = [F.max(F.when(F.col("model") == name, F.col("score"))).alias(f"score_{n}") for n, name in enumerate(names)]
    texts = predictions.groupBy("row_id", "eval_set", "label").agg(*scores).dropna()
    inputs = VectorAssembler(inputCols=[f"score_{n}" for n in range(len(names))], outputCol="scores")
    model = Pipeline(stages=[inputs, LogisticRegression(featuresCol="scores", regParam=0.01)]).fit(texts.where("eval_set = 'validation'"))
    path = fresh_dir(spark, "combined_detector")
    model.write().save(f"{path}/model")
    judged = PipelineModel.load(f"{path}/model").transform(texts.where("eval_set = 'test'"))
    return judged.select("row_id", "label", vector_to_array("probability")[1].alias("score")) \
        .withColumn("prediction", (F.col("score") > 0.5).cast("double"))
