"""Keyed stream state over the inbox: texts that arrive again, and lines per hour as the hours close.

Both jobs go on from their checkpoint when they are run again, and both forget
what the watermark has passed, so their state stays as large as the recent past.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from qalam.functions import text as tx
from qalam.streaming import inbox as ib
from qalam.streaming.inbox import Inbox
from qalam.streaming.jobs import InboxOutput, arrivals

RESENT_WITHIN_DAYS = 7
DAY = 86_400_000_000
LATE_BY = "1 day"

RESENT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("earlier_file", T.StringType()),
])

HOURS_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("lines", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("malformed", T.LongType()),
])

# The two latest arrivals of a text: their times in microseconds and, at each, the first file by name.
_STATE = "latest long, latest_file string, before long, before_file string"


def _mark_resent(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Name, for each arrival of a text, the latest file that brought it at an earlier time.

    All lines of a file arrive together, so an earlier arrival is always
    another file's, and two remembered times are enough.
    """
    if state.hasTimedOut:
        state.remove()
        return
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["micros", "file_name", "line_no"])
    latest, latest_file, before, before_file = state.get if state.exists else (None, None, None, None)
    earlier = []
    for micros, file_name in zip(rows["micros"], rows["file_name"], strict=True):
        if latest is None or micros > latest:
            latest, latest_file, before, before_file = int(micros), file_name, latest, latest_file
        recent = before is not None and micros - before <= RESENT_WITHIN_DAYS * DAY
        earlier.append(before_file if recent else None)
    state.update((latest, latest_file, before, before_file))
    expires = (latest + (RESENT_WITHIN_DAYS + 1) * DAY) // 1000
    state.setTimeoutTimestamp(max(expires, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame({"file_name": rows["file_name"], "line_no": rows["line_no"], "micros": rows["micros"],
                        "earlier_file": pd.Series(earlier, rows.index, dtype=object)})


def resent_texts(records: DataFrame) -> DataFrame:
    """Streaming records with text, each with the latest other file that brought the same text in the week before.

    Files must reach the stream in order of arrival; within a micro-batch any
    order will do.  A text is known by its SHA-256, and forgotten once nothing
    that arrives can match it any more.
    """
    texts = records.where(~tx.is_blank("abstract_text")).withWatermark("written_at", LATE_BY) \
        .select(F.sha2("abstract_text", 256).alias("text"), "file_name", "line_no", "written_at", F.unix_micros("written_at").alias("micros"))
    marked = texts.groupBy("text").applyInPandasWithState(
        _mark_resent, "file_name string, line_no int, micros long, earlier_file string", _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return marked.select("file_name", "line_no", F.timestamp_micros("micros").alias("written_at"), "earlier_file")


def mark_resent_texts(spark: SparkSession, inbox: Inbox, out_dir: str) -> DataFrame:
    """Mark the inbox texts that arrived before, append the marks to Parquet, and read all marks so far."""
    out = InboxOutput(out_dir)
    ib.run_to_end(ib.append_parquet(resent_texts(ib.records(inbox.lines(spark))), out.records, out.checkpoint("records")))
    return spark.read.schema(RESENT_SCHEMA).parquet(out.records)


def closed_hours(lines: DataFrame, late_by: str = LATE_BY) -> DataFrame:
    """Streaming lines, records and malformed lines per hour of arrival, each hour once no late file can change it."""
    counted = arrivals(lines).withWatermark("written_at", late_by).groupBy(F.window("written_at", "1 hour").alias("window"))
    return counted.agg(F.count("*").alias("lines"), F.count_if(F.col("kind") == "record").alias("records"),
                       F.count_if(F.col("kind") == "malformed").alias("malformed")) \
        .select(F.col("window.start").alias("hour"), "lines", "records", "malformed")


def count_closed_hours(spark: SparkSession, inbox: Inbox, out_dir: str, late_by: str = LATE_BY) -> DataFrame:
    """Append the hours that have closed since the last run to Parquet, and read all closed hours so far.

    An hour closes when a file arrives that is later than its end by more than
    ``late_by``.  Files that reach the stream after that are not counted.
    """
    out = InboxOutput(out_dir)
    ib.run_to_end(ib.append_parquet(closed_hours(inbox.lines(spark), late_by), out.records, out.checkpoint("records")))
    return spark.read.schema(HOURS_SCHEMA).parquet(out.records)
