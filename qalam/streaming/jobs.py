"""Streaming jobs over the document inbox: parse, add features, score, resume.

Every job drains the files present in the inbox in bounded micro-batches
(``availableNow``) and stops, which is how a scheduled streaming job runs;
``follow_inbox`` keeps watching until its caller stops it.  Each job writes its
records to a Parquet sink and its malformed lines to a quarantine sink, both
with their own checkpoints under one output folder:

    <out_dir>/records            <out_dir>/_checkpoints/records
    <out_dir>/quarantine         <out_dir>/_checkpoints/quarantine

Running a job again on the same ``out_dir`` resumes from the checkpoints:
files already taken are not read again and nothing is written twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from qalam.functions import text as tx
from qalam.operators import models as mo
from qalam.operators.features import CHARS_COL, PUNCT_COL
from qalam.streaming import inbox as ib
from qalam.streaming.inbox import Inbox

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("raw_line", T.StringType()),
])

RECORDS_SCHEMA = T.StructType(LINES_SCHEMA.fields[:3] + ib.RECORD_SCHEMA.fields)

ARRIVALS_SCHEMA = T.StructType(LINES_SCHEMA.fields[:3] + [T.StructField("kind", T.StringType())])

FEATURES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
    T.StructField(CHARS_COL, T.IntegerType()),
    T.StructField(PUNCT_COL, T.DoubleType()),
])

SCORES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("abstract_text", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
])

RUN_FIELD = T.StructField("run", T.IntegerType())


@dataclass
class InboxOutput:
    """Where a streaming job writes: records, quarantine and their checkpoints."""

    out_dir: str

    @property
    def records(self) -> str:
        return f"{self.out_dir}/records"

    @property
    def quarantine(self) -> str:
        return f"{self.out_dir}/quarantine"

    @property
    def arrivals(self) -> str:
        return f"{self.out_dir}/arrivals"

    def checkpoint(self, sink: str) -> str:
        return f"{self.out_dir}/_checkpoints/{sink}"


def _run(spark: SparkSession, inbox: Inbox, out: InboxOutput, to_rows, schema: T.StructType) -> DataFrame:
    """Take every file present, wait for the streams to end, and read the records sink back."""
    ib.run_to_end(*_start(spark, inbox, out, to_rows))
    return spark.read.schema(schema).parquet(out.records)


def _start(spark: SparkSession, inbox: Inbox, out: InboxOutput, to_rows, every: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the record and quarantine streams; without an interval they end when the inbox is drained."""
    lines = inbox.lines(spark)
    return (ib.append_parquet(to_rows(ib.records(lines)), out.records, out.checkpoint("records"), every),
            ib.append_parquet(ib.malformed(lines), out.quarantine, out.checkpoint("quarantine"), every))


def follow_inbox(spark: SparkSession, inbox: Inbox, out_dir: str, every: str = "5 seconds",
                 detector_path: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Watch the inbox until stopped, looking for new files at the given interval.

    Appends records, or their scores if a saved detector is given.  Returns
    the running record and quarantine streams; call ``stop()`` on both to end
    them.  A later run on the same ``out_dir`` goes on where they stopped.
    """
    to_rows = scoring(PipelineModel.load(detector_path)) if detector_path else (lambda df: df)
    return _start(spark, inbox, InboxOutput(out_dir), to_rows, every)


def arrivals(lines: DataFrame) -> DataFrame:
    """Every inbox line with its kind: record, empty or malformed."""
    return ib.with_parsed(lines).select("file_name", "line_no", "written_at", "kind")


def monitor_inbox(spark: SparkSession, inbox: Inbox, out_dir: str, detector_path: str,
                  every: str = "5 seconds") -> tuple[StreamingQuery, ...]:
    """Score the inbox live, as ``follow_inbox`` does, and log every arriving line for ``hourly_tally``.

    Call ``stop()`` on each of the returned streams to end the monitor.
    """
    out = InboxOutput(out_dir)
    log = ib.append_parquet(arrivals(inbox.lines(spark)), out.arrivals, out.checkpoint("arrivals"), every)
    return log, *follow_inbox(spark, inbox, out_dir, every, detector_path)


def hourly_tally(spark: SparkSession, out_dir: str) -> DataFrame:
    """Files, records, malformed lines, scored and flagged texts of a monitored inbox per hour of arrival (UTC)."""
    out = InboxOutput(out_dir)
    scores = spark.read.schema(SCORES_SCHEMA).parquet(out.records).select("file_name", "line_no", "score")
    lines = spark.read.schema(ARRIVALS_SCHEMA).parquet(out.arrivals).join(scores, ["file_name", "line_no"], "left")
    hour = F.timestamp_seconds(F.expr("unix_seconds(written_at) div 3600 * 3600"))
    per_file = lines.groupBy(hour.alias("hour"), "file_name").agg(
        F.count_if(F.col("kind") == "record").alias("records"), F.count_if(F.col("kind") == "malformed").alias("malformed"),
        F.count("score").alias("scored"), F.count_if(F.col("score") <= 0.5).alias("flagged"))
    return per_file.groupBy("hour").agg(
        F.count("*").alias("files"), *[F.sum(c).alias(c) for c in ("records", "malformed", "scored", "flagged")])


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The malformed lines a streaming job set aside."""
    return spark.read.schema(LINES_SCHEMA).parquet(InboxOutput(out_dir).quarantine)


def parse_inbox(spark: SparkSession, inbox: Inbox, out_dir: str, run: int | None = None) -> DataFrame:
    """Parse every inbox line into a record and append records to Parquet.

    Columns: file_name, line_no, written_at, abstract_text,
    abstract_text_clean, label, plus ``run`` (the given run number) when set.
    """
    schema = RECORDS_SCHEMA
    to_rows = (lambda df: df)
    if run is not None:
        schema = T.StructType(RECORDS_SCHEMA.fields + [RUN_FIELD])
        to_rows = (lambda df: df.withColumn("run", F.lit(run).cast("int")))
    return _run(spark, inbox, InboxOutput(out_dir), to_rows, schema)


def with_stream_features(df: DataFrame) -> DataFrame:
    """Character count and unique-punctuation ratio of each record's raw text."""
    return df.select("file_name", "line_no", "label",
                     tx.char_count("abstract_text").alias(CHARS_COL),
                     tx.unique_punct_ratio("abstract_text").alias(PUNCT_COL))


def inbox_features(spark: SparkSession, inbox: Inbox, out_dir: str) -> DataFrame:
    """Append each inbox record's stylometric scalars to Parquet."""
    return _run(spark, inbox, InboxOutput(out_dir), with_stream_features, FEATURES_SCHEMA)


def scoring(detector: PipelineModel):
    """Records with non-blank text, scored by a fitted raw-text-to-score pipeline.

    The pipeline's cleaning stage uses a record's producer-cleaned text when
    it is neither null nor empty and cleans the raw text otherwise.
    """
    def to_rows(df: DataFrame) -> DataFrame:
        scorable = df.where(~tx.is_blank("abstract_text"))
        return mo.scored(detector, "GBT", scorable, ["file_name", "line_no", "abstract_text", "label"])
    return to_rows


def score_inbox(spark: SparkSession, inbox: Inbox, detector_path: str, out_dir: str) -> DataFrame:
    """Score every inbox record with the saved detector and append the scores to Parquet."""
    detector = PipelineModel.load(detector_path)
    return _run(spark, inbox, InboxOutput(out_dir), scoring(detector), SCORES_SCHEMA)
