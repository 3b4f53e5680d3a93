"""The document inbox: a watched folder of JSON Lines files, read with Structured Streaming.

Producers drop small JSON Lines files into the inbox (in sub-folders or not);
each good line is an object with ``abstract_text``, ``abstract_text_clean``
and ``label``.  The stream

* reads each file whole as one row (``wholetext``), so line numbers can be
  attached; ``written_at`` is the file's arrival time;
* splits it into numbered lines and parses each line under the fixed record
  schema with ``from_json`` (escaped and raw UTF-8 decode alike; a missing
  key gives null, extra keys are ignored);
* tells records from malformed lines (any non-empty line that is not a JSON
  object), so bad lines are set aside in a quarantine table instead of
  becoming rows of nulls.

The file source keeps a log of the files it has taken in the checkpoint, so
every file is read once, also when it is delivered again under the same
path and across restarts; files are taken oldest first.  Sinks are Parquet
file sinks whose commit log makes each micro-batch's output appear exactly
once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# The fixed record schema of an inbox line.
RECORD_SCHEMA = T.StructType([
    T.StructField("abstract_text", T.StringType()),
    T.StructField("abstract_text_clean", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

LINE_COLS = ["file_name", "line_no", "written_at", "raw_line"]

# Files older than this, relative to the newest file seen, would be skipped
# by the file source; the inbox keeps every file, however late it arrives.
MAX_FILE_AGE = "36500d"


def _qualified_prefixes(folder: str) -> list[str]:
    folder = folder.rstrip("/")
    out = [folder + "/"]
    if folder.startswith("/"):
        out += ["file:" + folder + "/", "file://" + folder + "/"]
    return out


def relative_name(path: Column, names_root: str) -> Column:
    """``path`` without the leading ``names_root`` folder (the path as given if it lies elsewhere)."""
    out = path
    for prefix in _qualified_prefixes(names_root):
        out = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(out)
    return out


@dataclass(frozen=True)
class Inbox:
    """A watched folder and how it is read.

    A file is named by its path from ``names_root`` on (by default the folder
    that holds the inbox, so names start with the inbox's own name) and dated by
    its modification time, which file systems report in milliseconds.  With
    ``by_arrival`` each file lies in a folder of its own,
    ``arrived_micros=<time>/file_name=<name>``, as ``DataFrameWriter.partitionBy``
    lays them out; name and time then come from the folders and are exact on any
    storage.  ``files_per_trigger`` or ``bytes_per_trigger`` bounds each
    micro-batch; bytes suit an inbox of many small files, since every
    micro-batch has a fixed cost.
    """

    path: str
    files_per_trigger: int | None = None
    names_root: str | None = None
    by_arrival: bool = False
    bytes_per_trigger: int | None = None

    def watch(self, spark: SparkSession) -> DataFrame:
        """Streaming frame of inbox files: file_name, written_at, content (the whole file)."""
        reader = (spark.readStream.format("text")
                  .option("wholetext", "true")
                  .option("maxFileAge", MAX_FILE_AGE)
                  .option("latestFirst", "false"))
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.files_per_trigger))
        if self.bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", str(self.bytes_per_trigger))
        if self.by_arrival:
            files = reader.schema("value string, arrived_micros long, file_name string").load(self.path)
            return files.select("file_name", F.timestamp_micros("arrived_micros").alias("written_at"), F.col("value").alias("content"))
        names_root = self.names_root or self.path.rstrip("/").rsplit("/", 1)[0]
        files = reader.option("recursiveFileLookup", "true").load(self.path)
        return files.select(relative_name(F.col("_metadata.file_path"), names_root).alias("file_name"),
                            F.col("_metadata.file_modification_time").alias("written_at"),
                            F.col("value").alias("content"))

    def lines(self, spark: SparkSession) -> DataFrame:
        """Streaming frame of the files' numbered lines."""
        return split_lines(self.watch(spark))


def split_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file: file_name, line_no (from 1), written_at, raw_line.

    Lines end at ``\\n``; the empty piece after a final line break is not a line.
    """
    pieces = files.select("file_name", "written_at",
                          F.posexplode(F.split(F.col("content"), "\n")).alias("pos", "raw_line"),
                          F.size(F.split(F.col("content"), "\n")).alias("n"))
    kept = pieces.where(~((F.col("pos") == F.col("n") - 1) & (F.col("raw_line") == "")))
    return kept.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "written_at", "raw_line")


def is_json_object(line: Column) -> Column:
    """Whether a line is exactly one valid JSON object."""
    one = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<string>", _STRICT)
    value = F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), "v string", _STRICT)
    return F.coalesce(line.rlike(r"^\s*\{") & (F.size(one) == 1) & value["v"].isNotNull(), F.lit(False))


def with_parsed(lines: DataFrame, raw_col: str = "raw_line") -> DataFrame:
    """Add ``record`` (the parsed struct) and ``kind``: 'record', 'empty' or 'malformed'.

    A line is a record when it is one valid JSON object, whatever its fields; a
    field of another type than the schema's is null.  An empty line is neither;
    anything else (truncated text, arrays, bare values, white space only) is
    malformed.
    """
    line = F.col(raw_col)
    kind = F.when(line == "", "empty").when(is_json_object(line), "record").otherwise("malformed")
    return lines.withColumn("record", F.from_json(line, RECORD_SCHEMA, _STRICT)).withColumn("kind", kind)


def records(lines: DataFrame) -> DataFrame:
    """The records among inbox lines, under the fixed schema, beside their file and line."""
    parsed = with_parsed(lines).where(F.col("kind") == "record")
    return parsed.select("file_name", "line_no", "written_at",
                         *[F.col(f"record.{f.name}").alias(f.name) for f in RECORD_SCHEMA.fields])


def malformed(lines: DataFrame) -> DataFrame:
    """Inbox lines that are neither records nor empty, copied as they are."""
    return with_parsed(lines).where(F.col("kind") == "malformed").select(*LINE_COLS)


def append_parquet(df: DataFrame, sink_dir: str, checkpoint_dir: str, every: str | None = None) -> StreamingQuery:
    """Start appending a streaming frame to a Parquet sink with a checkpoint.

    With an interval (``every``) the query runs until it is stopped; without
    one it takes every file present, in bounded micro-batches, and stops.
    """
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(sink_dir)


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for draining queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")
