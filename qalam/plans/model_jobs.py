"""Feature and model jobs: hashed TF-IDF, training, evaluation, saving and batch scoring.

All jobs share one workspace per input folder and application.  The
workspace writes its intermediate tables (documents after the text stages,
the feature table) under a fresh folder of the shared checkpoint folder, so
the slow per-word stemming runs once, later stages read a short lineage, and
a lost executor re-reads files instead of recomputing the text stages.
Fitted classifiers are kept for the application's lifetime, so the jobs
that compare, evaluate, save or inspect them fit each one once.
"""

from __future__ import annotations

import logging
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalam.functions import hashing as hx
from qalam.functions.stopwords import stop_word_list
from qalam.operators import corpus as co
from qalam.operators import evaluation as ev
from qalam.operators import features as fe
from qalam.operators import models as mo
from qalam.plans import sql_terms as q
from qalam.plans.evaluation_jobs import scored_metrics
from qalam.session import fresh_dir
from qalam.sources import files, tables

log = logging.getLogger(__name__)

# ------------------------------------------------------------ hashed words

def hashed_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per corpus row, occurrences of its clean (unstemmed) words per hashed bucket."""
    corpus = tables.corpus_rows(spark, base_dir).select("row_id", "abstract_text")
    words = co.with_clean_words(corpus, tables.stopwords(spark, base_dir), out_col="words")
    counted = hx.with_bucket_counts(words, "words", "counts").select("row_id", F.inline("counts"))
    return counted.select("row_id", F.col("bucket").cast("int"), F.col("count").cast("long"))


def idf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document frequency and IDF of every bucket over the training documents' clean words.

    Each document contributes its distinct buckets once; the counts are a
    map-side partially aggregated ``groupBy`` and every bucket of
    ``0 .. NUM_BUCKETS-1`` is listed, those no document hits with 0.
    """
    corpus = tables.corpus_rows(spark, base_dir).select("row_id", "parent_id", "abstract_text")
    train = co.with_split(co.documents(corpus)).where(F.col("set") == "train")
    words = co.with_clean_words(train.select("row_id", "abstract_text"), tables.stopwords(spark, base_dir),
                                out_col="words")
    # Bucket -1 stands for "a document": its document frequency is N.
    marked = F.array_union(F.array(F.lit(-1)), F.col("counts.bucket"))
    per_doc = hx.with_bucket_counts(words, "words", "counts").select(F.explode(marked).alias("bucket"))
    doc_freq = per_doc.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    grid = spark.range(-1, hx.NUM_BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    full = grid.join(doc_freq, "bucket", "left").withColumn(
        "doc_freq", F.coalesce(F.col("doc_freq"), F.lit(0)).cast("long"))
    # One row per bucket (a fixed NUM_BUCKETS + 1 rows), so a whole-table window is small.
    n_docs = F.max(F.when(F.col("bucket") == -1, F.col("doc_freq"))).over(Window.partitionBy())
    out = full.withColumn("n_docs", n_docs).where(F.col("bucket") >= 0)
    return out.select("bucket", "doc_freq",
                      F.log((F.col("n_docs") + 1) / (F.col("doc_freq") + 1)).cast("double").alias("idf"))


# --------------------------------------------------------------- workspace

DOC_COLS = ["row_id", "label", "set", "abstract_text", "parent_id", "generated_by"]


class Workspace:
    """Documents, features and fitted models of one input folder, built once per application."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.root = fresh_dir(spark, "detector")
        self.lock = threading.RLock()
        self._stop_words: list[str] | None = None
        self._text_path: str | None = None
        self._feature_path: str | None = None
        self._feature_model: PipelineModel | None = None
        self._models: dict[str, tuple[object, float]] = {}
        self._fit_locks: dict[str, threading.Lock] = {}
        self._detector_path: str | None = None
        self.dropped_rows: int | None = None

    def stop_words(self) -> list[str]:
        if self._stop_words is None:
            self._stop_words = stop_word_list(tables.stopwords(self.spark, self.base_dir))
        return self._stop_words

    def documents(self) -> DataFrame:
        """Deduplicated documents with label (int) and set."""
        corpus = tables.corpus_rows(self.spark, self.base_dir).select(
            "row_id", "parent_id", "abstract_text", "label", "generated_by")
        return co.with_split(co.documents(corpus)).withColumn("label", F.col("label").cast("int")).select(*DOC_COLS)

    def text_table(self) -> DataFrame:
        """Documents after cleaning, stylometry and hashing, written once."""
        with self.lock:
            if self._text_path is None:
                staged = self.documents()
                for stage in fe.text_stages(self.stop_words()):
                    staged = stage.transform(staged)
                path = f"{self.root}/text_table"
                files.write_parquet(staged.select(*DOC_COLS, fe.CHARS_COL, fe.PUNCT_COL, fe.TF_COL), path)
                self._text_path = path
        return self.spark.read.parquet(self._text_path)

    def feature_model(self) -> PipelineModel:
        """Text stages, the IDF fitted on training documents, and the assembler."""
        with self.lock:
            if self._feature_model is None:
                text = self.text_table()
                idf: IDFModel = fe.idf_stage().fit(text.where(F.col("set") == "train"))
                self._feature_model = PipelineModel(fe.text_stages(self.stop_words()) + [idf, fe.assembler()])
        return self._feature_model

    def feature_table(self) -> DataFrame:
        """The written feature table; the rows the assembler skipped are counted and logged."""
        with self.lock:
            if self._feature_path is None:
                stages = self.feature_model().stages
                idf, assemble = stages[-2], stages[-1]
                text = self.text_table()
                feats = assemble.transform(idf.transform(text))
                out = feats.select("row_id", "label", "set", fe.CHARS_COL, fe.PUNCT_COL, fe.FEATURES_COL)
                path = f"{self.root}/feature_table"
                written = files.write_parquet(out, path)
                total = text.count()
                self.dropped_rows = total - written
                log.info("feature table: %d rows written, %d dropped for null or NaN features",
                         written, self.dropped_rows)
                self._feature_path = path
        return self.spark.read.parquet(self._feature_path)

    def fitted(self, name: str, overrides: dict | None = None):
        """(model, fit seconds) of a classifier fitted on the training rows of the feature table.

        The fitted model is saved under the workspace and loaded back: the
        stored copy outlives the application, and the loaded model carries
        no training summary (which holds the session and cannot be shipped
        to tasks with the model).
        """
        key = name if not overrides else f"{name}:{sorted(overrides.items())}"
        with self.lock:
            slot = self._fit_locks.setdefault(key, threading.Lock())
        with slot:
            if key not in self._models:
                estimator = mo.make_classifier(name, overrides)
                train = mo.dealt_for_fit(self.feature_table().where(F.col("set") == "train"), estimator)
                model, seconds = mo.fit_timed(estimator, train)
                path = f"{self.root}/models/{name}" + (f"-{uuid.uuid4().hex}" if overrides else "")
                model.write().overwrite().save(path)
                self._models[key] = (type(model).load(path), seconds)
        return self._models[key]

    def fitted_on(self, text: DataFrame, name: str, overrides: dict | None = None) -> PipelineModel:
        """IDF, assembler and classifier fitted together on chosen rows of a text table, saved and loaded back."""
        stages = [fe.idf_stage(), fe.assembler(), mo.make_classifier(name, overrides)]
        path = f"{self.root}/models/{name}-{uuid.uuid4().hex}"
        Pipeline(stages=stages).fit(mo.dealt_for_fit(text, stages[-1])).write().save(path)
        return PipelineModel.load(path)

    def scores(self, name: str, eval_set: str) -> DataFrame:
        """row_id, label, score, prediction of the fitted model on one set."""
        model, _ = self.fitted(name)
        rows = self.feature_table().where(F.col("set") == eval_set)
        return mo.scored(model, name, rows, ["row_id", "label"])

    def detector(self) -> PipelineModel:
        """Text stages, IDF, assembler and the fitted GBT as one pipeline model."""
        gbt, _ = self.fitted("GBT")
        return PipelineModel(list(self.feature_model().stages) + [gbt])

    def detector_path(self) -> str:
        """Where the detector was saved; saves it first when needed."""
        # Fitted before the lock is taken, since a fit that runs in another thread needs the lock to end.
        detector = self.detector() if self._detector_path is None else None
        with self.lock:
            if self._detector_path is None:
                path = f"{self.root}/detector"
                detector.write().overwrite().save(path)
                self._detector_path = path
        return self._detector_path


_WORKSPACES: dict[tuple[str, str, int | None], Workspace] = {}
_WS_LOCK = threading.Lock()


def _inputs_state(spark: SparkSession, base_dir: str) -> int | None:
    """A number that changes with the names, sizes and times of the files that detectors are made from."""
    paths = [tables.table_path(base_dir, name) for name in ("corpus_rows", "stopwords")]
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return found.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


def workspace(spark: SparkSession, base_dir: str) -> Workspace:
    """The shared workspace of ``base_dir`` in this application; a new one once its tables have changed."""
    key = (spark.sparkContext.applicationId, base_dir, _inputs_state(spark, base_dir))
    with _WS_LOCK:
        if key not in _WORKSPACES:
            _WORKSPACES[key] = Workspace(spark, base_dir)
        return _WORKSPACES[key]


# ------------------------------------------------------------ feature jobs

FEATURE_TABLE_SCHEMA_COLS = ["row_id", "label", "set", fe.CHARS_COL, fe.PUNCT_COL, fe.FEATURES_COL]


def featurize_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written feature table: stylometric scalars plus TF-IDF with IDF fitted on training rows."""
    return workspace(spark, base_dir).feature_table().select(*FEATURE_TABLE_SCHEMA_COLS)


# --------------------------------------------------------- training jobs

def _train_and_score(spark: SparkSession, base_dir: str, name: str,
                     overrides: dict | None = None) -> DataFrame:
    ws = workspace(spark, base_dir)
    model, _ = ws.fitted(name, overrides)
    rows = ws.feature_table().where(F.col("set") == "validation")
    return mo.scored(model, name, rows, ["row_id", "label"])


def train_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression fitted on training documents; validation rows with P(human)."""
    return _train_and_score(spark, base_dir, "LogisticRegression")


def train_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest fitted on training documents; validation rows with P(human)."""
    return _train_and_score(spark, base_dir, "RandomForest")


def train_linear_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear SVM fitted on training documents; validation rows with the label-1 margin."""
    return _train_and_score(spark, base_dir, "LinearSVM")


def train_gbt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted trees fitted on training documents; validation rows with P(human)."""
    return _train_and_score(spark, base_dir, "GBT")


def train_by_name(spark: SparkSession, base_dir: str, name: str = "RandomForest",
                  overrides: dict | None = None) -> DataFrame:
    """Train one classifier chosen by name; non-empty ``overrides`` replace its defaults.

    An unknown name fails before anything is read or written.
    """
    if overrides is None:
        overrides = {"numTrees": 20, "maxDepth": 5}
    mo.make_classifier(name, overrides)
    return _train_and_score(spark, base_dir, name, overrides)


def fit_all(ws: Workspace, names=mo.MODEL_NAMES, parallelism: int = len(mo.MODEL_NAMES)) -> None:
    """Fit several classifiers at once, as ``CrossValidator``'s ``parallelism`` does.

    Each iteration of an iterative fit is a short job; several fits
    submitted from separate threads keep the executors busy between each
    other's iterations.  A fit time is then the wall time of that fit while
    the others run.
    """
    ws.feature_table()
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(ws.fitted, names))


def written_scores(parts: list[DataFrame], purpose: str) -> DataFrame:
    """Scored frames as one written table, so that each text is scored once."""
    scores = reduce(DataFrame.unionByName, parts)
    path = fresh_dir(scores.sparkSession, purpose)
    files.write_parquet(scores, path)
    return scores.sparkSession.read.schema(scores.schema).parquet(path)


def _all_scores(ws: Workspace, names, eval_set: str) -> DataFrame:
    return written_scores([ws.scores(n, eval_set).withColumn("model", F.lit(n)) for n in names], f"scores-{eval_set}")


def train_compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each classifier's validation accuracy, weighted F1, exact AUC and fit seconds.

    The four classifiers are fitted one after another, so that their fit times compare.
    """
    ws = workspace(spark, base_dir)
    fit_all(ws, parallelism=1)
    metrics = scored_metrics(_all_scores(ws, mo.MODEL_NAMES, "validation"), ["model"])
    times = spark.createDataFrame([(n, float(ws.fitted(n)[1])) for n in mo.MODEL_NAMES],
                                  "model string, train_time_sec double")
    return metrics.join(times, "model").select("model", "accuracy", "f1_score", "auc", "train_time_sec")


def evaluate_on_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fitted classifier on the test documents: rows, accuracy, weighted F1, exact AUC."""
    ws = workspace(spark, base_dir)
    fit_all(ws)
    return scored_metrics(_all_scores(ws, mo.MODEL_NAMES, "test"), ["model"])


def model_roc_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC curves of logistic regression and GBT on the test documents."""
    ws = workspace(spark, base_dir)
    fit_all(ws, ["LogisticRegression", "GBT"])
    return ev.roc_curve(_all_scores(ws, ["LogisticRegression", "GBT"], "test"), ["model"])


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """GBT importance of the two stylometric features, as shares of all features' total gain."""
    gbt, _ = workspace(spark, base_dir).fitted("GBT")
    imp = gbt.featureImportances
    rows = [(fe.CHARS_COL, float(imp[0])), (fe.PUNCT_COL, float(imp[1]))]
    return spark.createDataFrame(rows, "feature string, importance double")


# ------------------------------------------------------ saving and scoring

def save_detector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the raw-text-to-score GBT pipeline, load it back, and score validation rows with both."""
    ws = workspace(spark, base_dir)
    docs = ws.documents().where(F.col("set") == "validation").select("row_id", "label", "abstract_text")
    before = mo.scored(ws.detector(), "GBT", docs, ["row_id", "label"]).select(
        "row_id", "label", F.col("score").alias("score_saved"))
    before_path = f"{ws.root}/scores_before_save"
    files.write_parquet(before, before_path)
    loaded = PipelineModel.load(ws.detector_path())
    after = mo.scored(loaded, "GBT", docs, ["row_id"]).select(
        "row_id", F.col("score").alias("score_loaded"), F.col("prediction").alias("prediction_loaded"))
    return (spark.read.parquet(before_path).join(after, "row_id")
            .select("row_id", "label", "score_saved", "score_loaded", "prediction_loaded"))


BATCH_SCORES_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("label", T.LongType()),
    T.StructField("score", T.DoubleType()), T.StructField("prediction", T.DoubleType()),
])

BATCH_SCORE_ROWS_SQL = f"SELECT row_id, label FROM corpus_rows WHERE NOT {q.blank('abstract_text')}"


def batch_score_corpus(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """Score every non-blank corpus row with the saved detector and write the scores as Parquet.

    ``partitions`` spreads a table of few, large row groups over more tasks.
    """
    detector = PipelineModel.load(workspace(spark, base_dir).detector_path())
    corpus = co.spread(co.filter_nonblank(
        tables.corpus_rows(spark, base_dir).select("row_id", "label", "abstract_text")), partitions)
    out = mo.scored(detector, "GBT", corpus, ["row_id", "label"])
    path = fresh_dir(spark, "batch_scores")
    written = files.write_parquet(out, path)
    return files.read_back(spark, path, BATCH_SCORES_SCHEMA, expected_rows=written)
