"""Inbox streaming jobs on a watched folder the test fills: parsing, quarantine, features, resume."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from qalam.plans import inbox_jobs
from qalam.streaming import jobs
from qalam.streaming.inbox import Inbox
from tests.oracle import assert_matches

# Made-up inbox lines for the test: records, a record with escaped non-ASCII
# text, a record missing keys, an extra key, an empty line, and malformed lines.
FILE_A = [
    json.dumps({"abstract_text": "نص أول، للتجربة!", "abstract_text_clean": "نص اول", "label": 1},
               ensure_ascii=False),
    json.dumps({"abstract_text": "نص ثان", "abstract_text_clean": "نص ثان", "label": 0}),
    "",
    '{"abstract_text": "truncated',
]
FILE_B = [
    json.dumps({"abstract_text": "  مسافات  ", "label": 0, "extra": 5}, ensure_ascii=False),
    "[1, 2]",
    json.dumps({"abstract_text_clean": "فقط"}, ensure_ascii=False),
]
FILE_C = [json.dumps({"abstract_text": "ملف متأخر", "abstract_text_clean": "", "label": 1}, ensure_ascii=False)]


def _write(inbox: str, name: str, lines: list[str], mtime: int) -> None:
    os.makedirs(inbox, exist_ok=True)
    path = os.path.join(inbox, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    os.utime(path, (mtime, mtime))


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="inbox-test-", dir="/tmp")


def test_parse_quarantine_and_resume(spark, folder):
    inbox, out = f"{folder}/inbox", f"{folder}/out"
    _write(inbox, "a.json", FILE_A, 1_700_000_000)
    _write(inbox, "b.json", FILE_B, 1_700_000_100)
    first = jobs.parse_inbox(spark, Inbox(inbox, files_per_trigger=1), out, run=1).collect()
    got = {(r.file_name, r.line_no): r for r in first}
    assert set(got) == {("inbox/a.json", 1), ("inbox/a.json", 2), ("inbox/b.json", 1), ("inbox/b.json", 3)}
    assert got[("inbox/a.json", 1)].abstract_text == "نص أول، للتجربة!"
    assert got[("inbox/a.json", 2)].abstract_text == "نص ثان"
    assert got[("inbox/b.json", 1)].abstract_text == "  مسافات  "
    assert got[("inbox/b.json", 3)].abstract_text is None and got[("inbox/b.json", 3)].label is None
    assert str(got[("inbox/b.json", 1)].written_at) == "2023-11-14 22:15:00"
    bad = {(r.file_name, r.line_no): r.raw_line for r in jobs.read_quarantine(spark, out).collect()}
    assert bad == {("inbox/a.json", 4): FILE_A[3], ("inbox/b.json", 2): "[1, 2]"}

    # A late file, with an older time than those already read, arrives after the stop.
    _write(inbox, "c.json", FILE_C, 1_600_000_000)
    second = jobs.parse_inbox(spark, Inbox(inbox, files_per_trigger=1), out, run=2)
    keys = second.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("n"), F.max("run").alias("run"))
    rows = {(r.file_name, r.line_no): (r.n, r.run) for r in keys.collect()}
    assert rows[("inbox/c.json", 1)] == (1, 2)
    assert all(n == 1 for n, _ in rows.values()) and len(rows) == 5
    assert len(jobs.read_quarantine(spark, out).collect()) == 2


def test_batch_size_does_not_change_records(spark, folder):
    inbox = f"{folder}/inbox"
    for i, lines in enumerate([FILE_A, FILE_B, FILE_C]):
        _write(inbox, f"f{i}.json", lines, 1_700_000_000 + i)
    one = jobs.parse_inbox(spark, Inbox(inbox, files_per_trigger=1), f"{folder}/one")
    all_at_once = jobs.parse_inbox(spark, Inbox(inbox), f"{folder}/all")
    assert one.count() == 5
    assert one.exceptAll(all_at_once).count() == 0 and all_at_once.exceptAll(one).count() == 0


def test_small_files_share_a_batch_bounded_by_bytes(spark, folder):
    inbox = f"{folder}/inbox"
    for i in range(12):
        _write(inbox, f"f{i}.json", FILE_B, 1_700_000_000 + i)
    for size, batches in ((1 << 20, 1), (1, 12)):
        out = jobs.InboxOutput(f"{folder}/out{size}")
        assert jobs.parse_inbox(spark, Inbox(inbox, bytes_per_trigger=size), out.out_dir).count() == 24
        assert len([n for n in os.listdir(f"{out.checkpoint('records')}/commits") if n.isdigit()]) == batches


def test_following_takes_new_files_until_stopped(spark, folder):
    inbox, out = f"{folder}/inbox", f"{folder}/out"
    _write(inbox, "a.json", FILE_A, 1_700_000_000)
    streams = jobs.follow_inbox(spark, Inbox(inbox), out, every="1 second")
    try:
        for stream in streams:
            stream.processAllAvailable()
        _write(inbox, "b.json", FILE_B, 1_700_000_100)
        for stream in streams:
            stream.processAllAvailable()
        assert all(stream.isActive for stream in streams)
    finally:
        for stream in streams:
            stream.stop()
    assert spark.read.parquet(f"{out}/records").count() == 4
    assert jobs.read_quarantine(spark, out).count() == 2
    _write(inbox, "c.json", FILE_C, 1_700_000_200)
    assert jobs.parse_inbox(spark, Inbox(inbox), out).count() == 5


def test_stream_features(spark, folder):
    inbox = f"{folder}/inbox"
    _write(inbox, "a.json", FILE_A, 1_700_000_000)
    rows = {r.line_no: r for r in jobs.inbox_features(spark, Inbox(inbox), f"{folder}/out").collect()}
    assert set(rows) == {1, 2}
    text = "نص أول، للتجربة!"
    assert rows[1].f1_total_chars == len(text)
    # Distinct marks that are neither letters, digits nor white space: the Arabic comma and "!".
    assert rows[1].f24_unique_punct_ratio == pytest.approx(2 / len(text))
    assert rows[2].f24_unique_punct_ratio == 0.0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_inbox_quarantine_matches_reference_sql(spark, name, sf001, odd):
    base = sf001 if name == "sf0.01" else odd
    assert_matches(inbox_jobs.inbox_quarantine(spark, base), inbox_jobs.INBOX_QUARANTINE_SQL, base)
