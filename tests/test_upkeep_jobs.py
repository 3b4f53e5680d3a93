"""Tuning, retraining, unseen generators and drift: exact counts from DuckDB, quality floors and laws."""

from __future__ import annotations

import pytest

from qalam.plans import sql_terms as q
from qalam.plans import upkeep_jobs as uj
from tests.oracle import duck

DOCS = f"WITH {q.DOCS_CTE}, d AS (SELECT *, {q.split_name('parent_id')} AS part FROM docs)"
INBOX = f"""SELECT DISTINCT file_name, line_no, written_at, raw_line ->> 'abstract_text' AS abstract_text, raw_line ->> 'label' AS label
FROM inbox_lines WHERE coalesce(json_valid(raw_line) AND json_type(raw_line::JSON) = 'OBJECT', false)
  AND NOT {q.blank("(raw_line ->> 'abstract_text')")}"""


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_drift_counts_and_shares(spark, base):
    rows = {r.generated_by: r for r in uj.detector_drift_by_generator(spark, base).collect()}
    con = duck(base)
    con.execute(f"CREATE VIEW inbox_origins AS SELECT DISTINCT * FROM read_parquet('{base}/inbox_origins.parquet')")
    arrived = dict(con.execute(f"""SELECT coalesce(generated_by, 'unknown'), count(*) FROM ({INBOX})
        LEFT JOIN inbox_origins USING (file_name, line_no) GROUP BY 1""").fetchall())
    known = dict(con.execute(f"SELECT generated_by, count(*) FROM corpus_rows WHERE NOT {q.blank('abstract_text')} GROUP BY 1").fetchall())
    assert {g: r.inbox_records for g, r in rows.items() if r.inbox_records} == arrived
    assert {g: r.corpus_texts for g, r in rows.items() if r.corpus_texts} == known
    machine = [r for g, r in rows.items() if g != "human" and r.corpus_texts]
    assert rows["human"].corpus_machine_share < sum(r.corpus_machine_share * r.corpus_texts for r in machine) / sum(r.corpus_texts for r in machine)


def test_unseen_generators(spark, base):
    rows = uj.unseen_generator_test(spark, base).collect()
    want = duck(base).execute(f"""{DOCS} SELECT generated_by, (SELECT count(*) FROM d WHERE part = 'train') - count_if(part = 'train'),
        count_if(part = 'test') FROM d WHERE generated_by <> 'human' GROUP BY generated_by""").fetchall()
    assert sorted((r.generated_by, r.train_documents, r.test_documents) for r in rows) == sorted(want)
    assert all(0 <= v <= 1 for r in rows for v in (r.unseen_rate, r.seen_rate, r.auc) if v is not None)
    if not base.endswith("odd"):
        assert sum(r.auc for r in rows) / len(rows) >= 0.65


def test_retraining_compares_both_detectors_on_the_same_texts(spark, base):
    rows = {(r.detector, r.eval_set): r for r in uj.retrain_with_inbox(spark, base).collect()}
    con = duck(base)
    tested = con.execute(f"{DOCS} SELECT count(*) FROM d WHERE part = 'test'").fetchone()[0]
    later = con.execute(f"""WITH {q.DOCS_CTE}, i AS (SELECT abstract_text, min(written_at) AS arrived FROM ({INBOX}) WHERE label IN ('0', '1')
        GROUP BY abstract_text) SELECT count_if(arrived >= '2026-05-09 00:00:00+00'::TIMESTAMPTZ) FROM i
        WHERE abstract_text NOT IN (SELECT abstract_text FROM docs)""").fetchone()[0]
    assert {k: r.texts for k, r in rows.items()} == {(d, e): n for d in ("current", "retrained")
                                                    for e, n in (("corpus_test", tested), ("inbox_latest", later))}
    if not base.endswith("odd"):
        assert min(r.auc for k, r in rows.items() if k[1] == "corpus_test") >= 0.7


def test_tuning_chooses_the_best_regularization(spark, base):
    rows = uj.tune_logistic(spark, base).collect()
    trained = duck(base).execute(f"{DOCS} SELECT count(*) FROM d WHERE part = 'train'").fetchone()[0]
    assert [r.documents for r in rows] == [trained] * 3
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and all(chosen[0].mean_auc >= r.mean_auc for r in rows)
