"""Edge cases of the operators on small rows built here (made up for the tests)."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from incidentlab.functions import quantiles
from incidentlab.functions.distributions import chi2_survival
from incidentlab.ml import features as fe
from incidentlab.operators import association as assoc
from incidentlab.operators import cleaning
from incidentlab.operators import evaluation as ev
from incidentlab.operators import profile as prof
from incidentlab.sources.reports import REPORT_SCHEMA, enforce_schema


def test_cleaning_is_null_safe(spark):
    df = spark.createDataFrame([("A", 2022), ("D", 2022), ("F", 2021), ("I", 2023), (None, 2024), ("A", None)],
                               "codigo_cierre string, anio int")
    audit = {r["step"]: (r["rows_before"], r["rows_after"]) for r in cleaning.prepare_audit(df).collect()}
    assert audit == {"drop_closed_as_duplicate": (6, 5), "drop_before_year": (5, 3), "build_target": (3, 3)}
    targets = [r["real"] for r in cleaning.prepare(df).orderBy(F.col("anio")).collect()]
    assert targets == [1, 0, 0]


def test_audit_of_arbitrary_steps_counts_each_output(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "v int")
    steps = [cleaning.Step("evens", lambda d: d.where(F.col("v") % 2 == 0)),
             cleaning.Step("big", lambda d: d.where(F.col("v") > 3))]
    rows = sorted(tuple(r) for r in cleaning.prepare_audit(df, steps).collect())
    assert rows == [("big", 2, 5, 3), ("evens", 1, 10, 5)]


def test_missing_column_is_an_error_and_nan_is_null(spark):
    df = spark.createDataFrame([("x", float("nan"))], "folio string, tiempo_cierre_min double")
    with pytest.raises(ValueError):
        enforce_schema(df, REPORT_SCHEMA)
    small = REPORT_SCHEMA.__class__([REPORT_SCHEMA["folio"], REPORT_SCHEMA["tiempo_cierre_min"]])
    assert enforce_schema(df, small).first()["tiempo_cierre_min"] is None


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "v double")
    row = prof.describe_numeric(df, ["v"]).first()
    assert row["q25"] == 1.75 and row["q50"] == 2.5 and row["q75"] == 3.25


def test_duplicates_count_repeats(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 3), (None, 3)], "folio string, v int")
    row = prof.duplicate_report(df).first()
    assert (row["rows"], row["repeated_rows"], row["repeated_folios"]) == (5, 2, 3)


def test_numeric_summary_moments(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 4.0, 100.0, None)], "v double")
    row = prof.numeric_summary(df, ["v"]).first()
    assert row["n"] == 5
    assert (row["q1"], row["median"], row["q3"]) == (2.0, 3.0, 4.0)
    assert row["std"] == pytest.approx(43.617657, abs=1e-6)
    assert row["skewness"] == pytest.approx(1.497537, abs=1e-6)
    assert row["kurtosis"] == pytest.approx(0.246716, abs=1e-6)
    const = prof.numeric_summary(spark.createDataFrame([(2.0,), (2.0,)], "v double"), ["v"]).first()
    assert const["skewness"] is None and const["kurtosis"] is None


def test_iqr_fence_and_cap(spark):
    df = spark.createDataFrame([(f"f{i}", v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0, None])],
                               "folio string, tiempo_cierre_min double")
    row = prof.iqr_outliers(df).first()
    assert row["fence"] == 7.0 and row["outliers"] == 1 and row["pct"] == 20.0
    clipped = {r["folio"]: r["clipped"] for r in prof.clip_upper(df).collect()}
    assert clipped["f4"] == pytest.approx(8.4) and clipped["f5"] is None and clipped["f0"] == 1.0
    box = prof.box_stats(df).first()
    assert box["upper_whisker"] == 4.0 and box["fliers_high"] == 1 and box["fliers_low"] == 0


def test_histogram_puts_max_in_last_bin(spark):
    df = spark.createDataFrame([(h,) for h in range(24)], "hora int")
    rows = prof.histogram(df, "hora", 24).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1] * 24
    same = prof.histogram(spark.createDataFrame([(5,), (5,)], "hora int"), "hora", 24).collect()
    assert {r["bin"]: r["count"] for r in same}[1] == 2 and len(same) == 24


def test_spearman_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (2.0, None)], "a double, b double")
    rho = {(r["col_a"], r["col_b"]): r["rho"] for r in assoc.spearman_matrix(df, ["a", "b"]).collect()}
    assert rho[("a", "b")] is None and rho[("b", "a")] is None
    assert rho[("a", "a")] == 1.0 and rho[("b", "b")] is None


def test_spearman_ties_take_average_rank(spark):
    rows = [(1.0, 1.0), (2.0, 2.0), (2.0, 3.0), (4.0, 4.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    rho = {(r["col_a"], r["col_b"]): r["rho"] for r in assoc.spearman_matrix(df, ["a", "b"]).collect()}
    ra, rb = [1, 2.5, 2.5, 4], [1, 2, 3, 4]
    ma, mb = sum(ra) / 4, sum(rb) / 4
    cov = sum((x - ma) * (y - mb) for x, y in zip(ra, rb))
    want = cov / math.sqrt(sum((x - ma) ** 2 for x in ra) * sum((y - mb) ** 2 for y in rb))
    assert rho[("a", "b")] == pytest.approx(want)


def test_chi_square_yates_on_two_by_two(spark):
    rows = [("r1", "c1")] * 10 + [("r1", "c2")] * 20 + [("r2", "c1")] * 30 + [("r2", "c2")] * 40
    df = spark.createDataFrame(rows, "r string, c string")
    row = assoc.chi_square_cramers_v(df, "r", "c").first()
    assert row["chi2"] == pytest.approx(0.446429, abs=1e-6) and row["dof"] == 1
    assert row["p_value"] == pytest.approx(chi2_survival(0.446429, 1), abs=1e-6)


def test_chi_square_tail_values():
    assert chi2_survival(3.841459, 1) == pytest.approx(0.05, abs=1e-6)
    assert chi2_survival(124.342, 100) == pytest.approx(0.05, abs=1e-4)


def test_imputation_and_encoding(spark):
    cats = spark.createDataFrame([("b",), ("a",), ("c",), (None,)], "k string")
    assert fe.collect_fills(fe.fit_modes(cats, ["k"])) == {"k": "a"}
    nums = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert fe.collect_fills(fe.fit_medians(nums, ["v"])) == {"v": 2.5}
    sc = fe.fit_scaling(nums, ["v"]).first()
    assert sc["mean"] == 4.0 and sc["scale"] == pytest.approx(3.535534, abs=1e-6)
    train = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    rows = spark.createDataFrame([("z", 1.0), ("b", 2.0), (None, 3.0)], "k string, v double")
    out = {r["v"]: list(r["features"]) for r in fe.encode(train, rows, ["k"], ["v"]).collect()}
    assert out[1.0] == [0.0, 0.0, 1.0]  # unseen: no slot set
    assert out[2.0] == [0.0, 1.0, 2.0]
    assert out[3.0] == [1.0, 0.0, 3.0]  # null takes the training mode 'a'


def _scored(spark, tn, fp, fn, tp):
    rows = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    return spark.createDataFrame(rows, "real int, prediction int").withColumn(
        "score", F.col("prediction").cast("double"))


def test_metrics_from_published_counts(spark):
    row = ev.classification_metrics(_scored(spark, 14020, 7144, 11991, 24822)).first()
    assert row["accuracy"] == pytest.approx(0.6700, abs=5e-5)
    assert row["macro_f1"] == pytest.approx(0.6581, abs=5e-5)
    assert row["weighted_f1"] == pytest.approx(0.6753, abs=5e-5)
    base = _scored(spark, 0, 21164, 0, 36813)
    b = ev.classification_metrics(base).first()
    assert b["accuracy"] == pytest.approx(0.635, abs=5e-4) and b["macro_f1"] == pytest.approx(0.388, abs=5e-4)
    assert ev.roc_auc(base).first()["auc"] == 0.5


def test_auc_ties_count_half(spark):
    rows = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1)]
    df = spark.createDataFrame(rows, "real int, score double")
    # pairs (pos, neg): (0.9, 0.9) tie -> 0.5, (0.9, 0.1) -> 1, (0.5, 0.9) -> 0, (0.5, 0.1) -> 1
    assert ev.roc_auc(df).first()["auc"] == pytest.approx(2.5 / 4)
    curve = ev.roc_curve(df).orderBy("position").collect()
    assert [(r["fpr"], r["tpr"]) for r in curve] == [(0.0, 0.0), (0.5, 0.5), (0.5, 1.0), (1.0, 1.0)]


def test_rates_round_the_exact_percentage(spark):
    from incidentlab.operators.association import rate_by_group
    rows = spark.createDataFrame([("A", int(i < 46)) for i in range(160)], "channel string, real int")
    found = rate_by_group(rows, "channel", "real").first()
    assert found["pct_real"] == found["global_pct_real"] == 28.8


def test_times_ignore_the_session_zone(spark):
    from incidentlab.functions.calendar import parse_time
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        times = spark.createDataFrame([("2022-04-03 02:30:00",), ("03/04/2022 02:30",), ("soon",), (None,)], "t string")
        found = [r[0] and str(r[0]) for r in times.select(parse_time(times["t"])).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2022-04-03 02:30:00", "2022-04-03 02:30:00", None, None]


def test_outliers_of_an_empty_column_are_one_row(spark):
    from incidentlab.operators.profile import box_stats, iqr_outliers
    empty = spark.createDataFrame([(None,)], "tiempo_cierre_min double")
    assert iqr_outliers(empty).first()["n"] == 0 and iqr_outliers(empty).count() == 1
    assert box_stats(empty).count() == 1


def test_error_rate_rounds_the_exact_percentage(spark):
    from incidentlab.operators.evaluation import error_rate_by_group
    rows = spark.range(160).selectExpr("'a' AS channel", "1 AS real", "IF(id < 46, 0, 1) AS prediction")
    assert error_rate_by_group(rows, "channel").first()["error_pct"] == 28.8  # 28.75, half to even


@pytest.mark.parametrize("accuracy", [None, 10])
def test_exact_quantiles_of_any_size_and_sketch(spark, monkeypatch, accuracy):
    """One path for small and large groups; a poor sketch costs time, not correctness."""
    if accuracy:
        monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", accuracy)
        monkeypatch.setattr(quantiles, "_MARGIN", 0.0)
    rng = np.random.default_rng(5)
    large = rng.normal(size=150_000).round(6)
    large[:50_000] = 0.25  # a third of the rows share one value
    groups = {"large": large, "small": rng.integers(0, 9, 40).astype(float), "one": np.array([3.5])}
    table = spark.createDataFrame(pd.concat([pd.DataFrame({"g": g, "v": v}) for g, v in groups.items()]))
    probs = [0.0, 0.25, 0.5, 0.61, 0.999, 1.0]
    found = {r["g"]: list(r)[1:] for r in quantiles.exact_quantiles(table, ["g"], "v", probs, with_count="n").collect()}
    for g, values in groups.items():
        assert np.allclose(found[g][:-1], np.quantile(values, probs), rtol=0, atol=1e-12) and found[g][-1] == len(values)
