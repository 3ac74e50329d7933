"""Model jobs with small forests: the laws the analysis relies on."""

import pytest
from incidentlab.plans import evaluation, modeling


@pytest.fixture(scope="module")
def baseline_f1(spark, sf001):
    return evaluation.majority_baseline(spark, sf001).first()["macro_f1"]


def test_tuning_rows_are_stored_before_they_are_dealt_into_folds(spark, sf0001):
    train, _ = modeling._holdout(spark, sf0001, with_row_id=True)
    folds = modeling._tuning_frame(train, 100)
    assert folds.inputFiles() == []
    assert sorted(r["count"] for r in folds.groupBy("fold").count().collect()) in ([33, 33, 34], [32, 34, 34])
