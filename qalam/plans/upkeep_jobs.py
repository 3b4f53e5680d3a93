"""Keeping a detector fit for use: tuning, retraining, unseen generators and drift.

Each job works on the text table of the folder's workspace, whose rows are
already cleaned and hashed, so that a refit costs no text processing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.functions import text as tx
from qalam.operators import corpus as co
from qalam.operators import evaluation as ev
from qalam.operators import features as fe
from qalam.operators import models as mo
from qalam.plans.model_jobs import Workspace, workspace, written_scores
from qalam.session import fresh_dir
from qalam.sources import tables
from qalam.streaming import inbox as ib

FOLDS = 3
REG_PARAMS = (0.01, 0.1, 1.0)
RETRAIN_UNTIL = "2026-05-09 00:00:00+00:00"
FITS_AT_ONCE = 4


def _flagged_share(where=None):
    """Share of the rows that are scored as machine-written."""
    machine = (F.col("score") <= 0.5).cast("double")
    return F.avg(machine if where is None else F.when(where, machine))


def tune_logistic(spark: SparkSession, base_dir: str, reg_params: tuple[float, ...] = REG_PARAMS) -> DataFrame:
    """Cross-validated AUC of each regularization strength; the best one is refitted on all training rows and saved.

    An abstract's texts share a fold.  Folds that hold one class only have no
    AUC and are left out of the mean; ties go to the stronger regularization.
    """
    ws = workspace(spark, base_dir)
    train = ws.text_table().where("set = 'train'").withColumn("fold", tx.md5_bucket("parent_id", "42") % FOLDS)

    def settings(reg: float) -> dict:
        return mo.DEFAULTS["LogisticRegression"][1] | {"regParam": reg}

    def score(run: tuple[float, int]) -> DataFrame:
        reg, fold = run
        model = ws.fitted_on(train.where(F.col("fold") != fold), "LogisticRegression", settings(reg))
        return mo.scored(model, "LogisticRegression", train.where(F.col("fold") == fold), ["label", "fold"]) \
            .withColumn("reg_param", F.lit(reg))

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        scores = written_scores(list(pool.map(score, [(r, k) for r in reg_params for k in range(FOLDS)])), "tuning")
    counts = scores.groupBy("reg_param").agg(F.count("*").alias("documents"))
    aucs = ev.exact_auc(scores, ["reg_param", "fold"]).groupBy("reg_param").agg(F.avg("auc").alias("mean_auc"))
    table = counts.join(aucs, "reg_param").collect()
    best = max(table, key=lambda r: (r["mean_auc"] is not None, r["mean_auc"] or 0.0, r["reg_param"]))["reg_param"]
    ws.fitted_on(train, "LogisticRegression", settings(best))
    return spark.createDataFrame([(*r, r["reg_param"] == best) for r in table],
                                 "reg_param double, documents long, mean_auc double, chosen boolean")


def unseen_generator_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detection of each generator's test texts by a detector that never saw that generator, and by the full one."""
    ws = workspace(spark, base_dir)
    text = ws.text_table()
    train, test = text.where("set = 'train'"), text.where("set = 'test'")
    names = [r[0] for r in text.where("generated_by <> 'human'").select("generated_by").distinct().collect()]
    by = F.col("generated_by")

    def score(name: str) -> DataFrame:
        model = ws.fitted_on(train.where(~by.eqNullSafe(name)), "GBT")
        return mo.scored(model, "GBT", test.where(by.isin(name, "human")), ["label", "generated_by"]) \
            .withColumn("left_out", F.lit(name))

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        unseen = written_scores(list(pool.map(score, names)), "unseen_generators")
    full = PipelineModel([*ws.feature_model().stages[-2:], ws.fitted("GBT")[0]])
    seen = mo.scored(full, "GBT", test.where("generated_by <> 'human'"), ["generated_by"]) \
        .groupBy("generated_by").agg(_flagged_share().alias("seen_rate"))
    rates = unseen.groupBy(F.col("left_out").alias("generated_by")).agg(_flagged_share(by == F.col("left_out")).alias("unseen_rate"))
    aucs = ev.exact_auc(unseen, ["left_out"]).withColumnRenamed("left_out", "generated_by")
    counts = text.groupBy("generated_by").agg(F.count_if(F.col("set") == "train").alias("own"),
                                              F.count_if(F.col("set") == "test").alias("test_documents"))
    return counts.where("generated_by <> 'human'").join(rates, "generated_by", "left").join(seen, "generated_by", "left") \
        .join(aucs, "generated_by", "left") \
        .select("generated_by", (F.lit(train.count()) - F.col("own")).alias("train_documents"), "test_documents",
                "unseen_rate", "seen_rate", "auc")


def inbox_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inbox records with a text, each line once."""
    lines = tables.inbox_lines(spark, base_dir).dropDuplicates(["file_name", "line_no"])
    return co.filter_nonblank(ib.records(lines))


def new_labelled_texts(ws: Workspace) -> DataFrame:
    """Labelled inbox texts that are no document yet, the earliest of equal ones, after the text stages."""
    arrival = F.struct("written_at", "file_name", "line_no")
    texts = inbox_records(ws.spark, ws.base_dir).where("label in (0, 1)").select("abstract_text", "label", arrival.alias("arrival"))
    texts = co.dedup_exact(texts, id_col="arrival").join(ws.text_table().select("abstract_text"), "abstract_text", "left_anti")
    for stage in fe.text_stages(ws.stop_words()):
        texts = stage.transform(texts)
    texts = texts.select("label", F.col("arrival.written_at").alias("written_at"), fe.CHARS_COL, fe.PUNCT_COL, fe.TF_COL)
    return written_scores([texts], "new_texts")


def retrain_with_inbox(spark: SparkSession, base_dir: str, until: str = RETRAIN_UNTIL) -> DataFrame:
    """Refit the detector with labelled inbox texts written before ``until`` and compare it with the current one.

    Both are scored on the corpus's test documents and on the later inbox
    texts.  The retrained detector is saved beside the current one.
    """
    ws = workspace(spark, base_dir)
    used = ["label", fe.CHARS_COL, fe.PUNCT_COL, fe.TF_COL]
    text, fresh = ws.text_table(), new_labelled_texts(ws)
    early = F.col("written_at") < F.to_timestamp(F.lit(until))
    refit = ws.fitted_on(text.where("set = 'train'").select(*used).unionByName(fresh.where(early).select(*used)), "GBT")
    PipelineModel(fe.text_stages(ws.stop_words()) + refit.stages).write().save(fresh_dir(spark, "retrained_detector"))
    detectors = {"current": PipelineModel([*ws.feature_model().stages[-2:], ws.fitted("GBT")[0]]), "retrained": refit}
    held_out = {"corpus_test": text.where("set = 'test'"), "inbox_latest": fresh.where(~early)}
    group = ["detector", "eval_set"]
    scores = written_scores([mo.scored(model, "GBT", rows, ["label"]).withColumns({"detector": F.lit(d), "eval_set": F.lit(e)})
                       for d, model in detectors.items() for e, rows in held_out.items()], "retraining")
    quality = scores.groupBy(*group).agg(F.count("*").alias("texts"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    grid = spark.createDataFrame([(d, e) for d in detectors for e in held_out], "detector string, eval_set string")
    return grid.join(quality, group, "left").join(ev.exact_auc(scores, group), group, "left") \
        .select(*group, F.coalesce("texts", F.lit(0)).alias("texts"), "accuracy", "auc")


def detector_drift_by_generator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of texts the detector flags, per generator, in the inbox and in the corpus.

    A generator that the corpus lacks, or whose inbox share is far lower,
    calls for retraining.  Unregistered inbox lines count as 'unknown'.
    """
    detector = PipelineModel.load(workspace(spark, base_dir).detector_path())
    origins = tables.inbox_origins(spark, base_dir).dropDuplicates(["file_name", "line_no"])
    arrived = mo.scored(detector, "GBT", inbox_records(spark, base_dir), ["file_name", "line_no"]) \
        .join(origins, ["file_name", "line_no"], "left").withColumn("generated_by", F.coalesce("generated_by", F.lit("unknown")))
    corpus = co.filter_nonblank(tables.corpus_rows(spark, base_dir).select("abstract_text", "generated_by"))
    known = mo.scored(detector, "GBT", corpus, ["generated_by"])
    inbox_side = arrived.groupBy("generated_by").agg(F.count("*").alias("inbox_records"), _flagged_share().alias("inbox_machine_share"))
    corpus_side = known.groupBy("generated_by").agg(F.count("*").alias("corpus_texts"), _flagged_share().alias("corpus_machine_share"))
    return inbox_side.join(corpus_side, "generated_by", "full").select(
        "generated_by", F.coalesce("inbox_records", F.lit(0)).alias("inbox_records"), "inbox_machine_share",
        F.coalesce("corpus_texts", F.lit(0)).alias("corpus_texts"), "corpus_machine_share")
