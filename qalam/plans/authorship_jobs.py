"""Jobs on a text's author: why the detector decides as it does, and which generator wrote the text."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.functions.hashing import with_bucket_counts
from qalam.operators import features as fe
from qalam.operators import models as mo
from qalam.plans.model_jobs import Workspace, workspace
from qalam.session import fresh_dir

INTERCEPT = "intercept"
STYLE_COLS = (fe.CHARS_COL, fe.PUNCT_COL)


def _test_words(ws: Workspace) -> DataFrame:
    """Distinct clean words of each test document with their counts: row_id, part, value."""
    docs = ws.documents().where("set = 'test'").select("row_id", "abstract_text")
    words = fe.TextCleaner(stopWords=ws.stop_words()).transform(docs).select("row_id", F.explode(fe.WORDS_COL).alias("part"))
    return words.groupBy("row_id", "part").agg(F.count("*").cast("double").alias("value"))


def explain_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every word and style feature of a test text adds to the detector's log-odds of a human author.

    The detector is the logistic regression, whose log-odds are a sum over the
    text's parts; a document's contributions add up to the log-odds of its
    score.  A text without clean words has the empty word as its only one.
    """
    ws = workspace(spark, base_dir)
    model, _ = ws.fitted("LogisticRegression")
    idf = ws.feature_model().stages[-2].idf.toArray()
    chars, punct, *by_bucket = model.coefficients.toArray().tolist()
    weights = spark.createDataFrame([(i, w * float(f)) for i, (w, f) in enumerate(zip(by_bucket, idf, strict=True))], "bucket int, weight double")

    test = ws.feature_table().where("set = 'test'")
    scores = mo.scored(model, "LogisticRegression", test, ["row_id", *STYLE_COLS])
    style = scores.select("row_id", F.inline(F.array(*[
        F.struct(F.lit(part).alias("part"), value.cast("double").alias("value"), F.lit(weight).alias("weight"))
        for part, value, weight in ((INTERCEPT, F.lit(1), float(model.intercept)), (fe.CHARS_COL, F.col(fe.CHARS_COL), chars), (fe.PUNCT_COL, F.col(fe.PUNCT_COL), punct))])))
    hashed = with_bucket_counts(_test_words(ws).withColumn("own", F.array("part")), "own", "hashed")
    # One weight per bucket: the table has a fixed, small size.
    words = hashed.withColumn("bucket", F.col("hashed")[0]["bucket"]).join(F.broadcast(weights), "bucket").select("row_id", "part", "value", "weight")
    parts = style.unionByName(words).withColumn("contribution", F.col("value") * F.col("weight"))
    return parts.join(scores.select("row_id", "score"), "row_id").select("row_id", "part", "value", "contribution", "score")


def identify_author(spark: SparkSession, base_dir: str) -> DataFrame:
    """The likeliest author of every test document: a human or one of the generators seen in training.

    One multinomial logistic regression over all authors, on the detector's
    features.  It is fitted on training documents, saved and loaded back.
    """
    ws = workspace(spark, base_dir)
    idf, assemble = ws.feature_model().stages[-2:]
    rows = assemble.transform(idf.transform(ws.text_table())).select("row_id", "set", "generated_by", fe.FEATURES_COL)
    train = rows.where("set = 'train'")
    index = StringIndexer(inputCol="generated_by", outputCol="author").fit(train)
    classifier = LogisticRegression(labelCol="author", featuresCol=fe.FEATURES_COL, family="multinomial", maxIter=50, regParam=0.01)
    named = IndexToString(inputCol="prediction", outputCol="predicted_author", labels=index.labels)
    path = fresh_dir(spark, "author-model") + "/model"
    Pipeline(stages=[classifier, named]).fit(index.transform(train)).write().save(path)
    found = PipelineModel.load(path).transform(rows.where("set = 'test'"))
    return found.select("row_id", "generated_by", "predicted_author", F.array_max(vector_to_array("probability")).alias("probability"))
