"""Calibrated probabilities and the choice of the cheapest action."""

import pytest
from pyspark.sql import functions as F

from incidentlab.ml.calibrated import Costs, calibration_table, cheapest_action, fit_calibrated
from incidentlab.operators.cleaning import FeatureSpec
from incidentlab.plans import triage
from incidentlab.plans.common import REQUESTS
from incidentlab.sources.reports import table_path


def test_cheapest_action(spark):
    rows = spark.createDataFrame([(p,) for p in (None, 0.0, 0.2, 0.25, 0.5, 0.75, 0.8, 1.0)], "p double")
    action, cost = cheapest_action(F.col("p"))
    got = [(r.p, r.action, round(r.cost, 9)) for r in rows.select("p", action.alias("action"), cost.alias("cost")).collect()]
    assert got == [(None, "verificar", 0.25), (0.0, "no despachar", 0.0), (0.2, "no despachar", 0.2), (0.25, "verificar", 0.25),
                   (0.5, "verificar", 0.25), (0.75, "verificar", 0.25), (0.8, "despachar", 0.2), (1.0, "despachar", 0.0)]
    action, _ = cheapest_action(F.col("p"), Costs(in_vain=1.0, missed=9.0, verification=5.0))
    assert [r.a for r in rows.select(action.alias("a")).collect()][1:3] == ["no despachar", "despachar"]


def test_calibration_groups(spark):
    rows = spark.range(1000).select((F.col("id") / 1000).alias("p_real"), (F.col("id") % 2).alias("real"))
    table = calibration_table(rows).orderBy("part").collect()
    assert [r.n for r in table] == [100] * 10
    assert table[0].mean_p == pytest.approx(0.0495) and table[0].gap == pytest.approx(0.4505)


def test_inputs_known_only_at_closing_are_refused(spark, sf0001):
    train, calibration, _ = triage.labelled_parts(spark, sf0001)
    with pytest.raises(ValueError, match="tiempo_cierre_min"):
        fit_calibrated(train, calibration, spec=FeatureSpec(extra_numeric=("tiempo_cierre_min",)))


def test_triage_is_calibrated_and_complete(spark, sf001):
    groups, cost = triage.triage_report(spark, sf001)
    groups, cost = groups.collect(), cost.first()
    assert sum(r.n for r in groups) == cost.n >= 2000
    assert sum(r.gap for r in groups) / len(groups) <= 0.05
    assert cost.actual_cost <= 0.25 and cost.expected_cost == pytest.approx(cost.actual_cost, abs=0.03)
    requests = spark.read.parquet(table_path(sf001, REQUESTS))
    out = triage.triage_new_requests(spark, sf001)
    joined = out.join(requests, "solicitud_id")
    assert out.count() == joined.count() == requests.count()
    assert joined.where((F.col("latitud").isNull() | F.col("longitud").isNull()) != F.col("p_real").isNull()).count() == 0
    assert out.where("p_real IS NULL AND decision != 'verificar' OR p_real NOT BETWEEN 0 AND 1").count() == 0
