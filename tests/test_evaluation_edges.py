"""ROC and AUC at the edges: no rows at all, and more pairs than 64 bits can count."""

import pytest
from pyspark.sql import functions as F

from qalam.operators import evaluation as ev


def test_no_rows(spark):
    none = spark.createDataFrame([], "model string, label double, score double")
    assert ev.roc_curve(none, ["model"]).count() == 0
    assert ev.exact_auc(none, ["model"]).count() == 0
    assert ev.binned_auc(none, ["model"]).count() == 0


def test_share_of_more_pairs_than_a_long_holds(spark):
    totals = spark.createDataFrame([(4_000_000_000, 12_000_000_000)], "p long, n long")
    share = totals.select(ev.pair_share(F.lit(3.6e19), F.col("p"), F.col("n"))).first()[0]
    assert share == pytest.approx(0.75)


@pytest.mark.parametrize("buckets", [None, 1, 3])
def test_auc_does_not_depend_on_the_ranges(spark, buckets):
    rows = [("m", float(i % 3 == 0), float(i % 7)) for i in range(50)]
    preds = spark.createDataFrame(rows, "model string, label double, score double")
    wins = [1.0 if a > b else 0.5 if a == b else 0.0 for _, x, a in rows if x for _, y, b in rows if not y]
    assert ev.exact_auc(preds, ["model"], buckets=buckets).first().auc == pytest.approx(sum(wins) / len(wins))
