"""Batch jobs over the inbox line table: setting aside lines that are not records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalam.session import fresh_dir
from qalam.sources import files, tables
from qalam.streaming import inbox as ib
from qalam.streaming.jobs import LINES_SCHEMA

INBOX_QUARANTINE_SQL = """SELECT DISTINCT file_name, line_no, written_at, raw_line FROM inbox_lines
WHERE raw_line <> '' AND NOT coalesce(json_valid(raw_line) AND json_type(raw_line::JSON) = 'OBJECT', false)"""


def inbox_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the inbox lines that are not valid JSON records to a quarantine table.

    A line delivered twice (same file and line number) is listed once.
    Returns the quarantine table read back.
    """
    lines = tables.inbox_lines(spark, base_dir).dropDuplicates(["file_name", "line_no"])
    path = fresh_dir(spark, "inbox_quarantine")
    written = files.write_parquet(ib.malformed(lines), path)
    return files.read_back(spark, path, LINES_SCHEMA, expected_rows=written)
