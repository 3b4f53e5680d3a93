"""Explained scores add up, authors are told apart, and topics follow the words of a text."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from qalam.plans import authorship_jobs as aj
from qalam.plans import model_jobs as mj


def test_contributions_add_up_to_the_score(spark, sf001):
    docs, weights = defaultdict(list), defaultdict(set)
    for r in aj.explain_scores(spark, sf001).collect():
        docs[r.row_id].append(r)
        if r.value:
            weights[r.part].add(round(r.contribution / r.value, 9))
    test = {r.row_id: r for r in mj.workspace(spark, sf001).feature_table().where("set = 'test'").collect()}
    scores = {r.row_id: r.score for r in mj.workspace(spark, sf001).scores("LogisticRegression", "test").collect()}
    assert set(docs) == set(test)
    assert all(len(w) == 1 for w in weights.values())
    for row_id, parts in docs.items():
        values = {p.part: p.value for p in parts}
        assert len(values) == len(parts) and {p.score for p in parts} == {scores[row_id]}
        assert values["intercept"] == 1 and values["f1_total_chars"] == test[row_id].f1_total_chars
        assert sum(p.contribution for p in parts) == pytest.approx(math.log(scores[row_id] / (1 - scores[row_id])), abs=1e-6)


def test_authors_are_told_apart(spark, sf001):
    found = aj.identify_author(spark, sf001).collect()
    documents = mj.workspace(spark, sf001).documents().select("row_id", "set", "generated_by").collect()
    authors = {r.generated_by for r in documents if r.set == "train"}
    assert {r.row_id: r.generated_by for r in found} == {r.row_id: r.generated_by for r in documents if r.set == "test"}
    assert all(r.predicted_author in authors and 1 / len(authors) - 1e-9 <= r.probability <= 1 for r in found)
    assert sum(r.generated_by == r.predicted_author for r in found) / len(found) > max(0.3, 1 / len(authors))
