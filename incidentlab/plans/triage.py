"""Triage of new requests: send a unit, hold it back, or have a person verify first."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.ml.calibrated import (CalibratedSettings, Costs, calibration_table, cheapest_action, fit_calibrated,
                                       with_probability)
from incidentlab.plans.common import REPORTS, REQUESTS, cleaned_reports, is_test_folio
from incidentlab.session import work_dir
from incidentlab.sources import storage
from incidentlab.sources.reports import scan_requests, table_path

#: Part of the storage key: raise it when the model's inputs or stages change.
MODEL_LAYOUT = "v1"


def labelled_parts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned reports to fit the forest, to calibrate it, and to measure it on.

    Reports with the same id stay together.
    """
    cleaned = cleaned_reports(spark, tables_dir)
    rest, quarter = cleaned.where(~is_test_folio()), F.pmod(F.xxhash64("folio"), F.lit(4)) == 0
    return rest.where(~quarter), rest.where(quarter), cleaned.where(is_test_folio())


def triage_model(spark: SparkSession, tables_dir: str, settings: CalibratedSettings = CalibratedSettings(),
                 costs: Costs = Costs()) -> PipelineModel:
    """The calibrated classifier of an input, fitted and saved once.

    Beside the model lie ``calibration`` (ten groups of held-out reports) and ``cost``
    (mean cost of a held-out report when triaged).
    """
    path = _folder(spark, tables_dir, settings)
    if not storage.exists(spark, f"{path}/cost/_SUCCESS"):
        train, calibration, held_out = labelled_parts(spark, tables_dir)
        fit_calibrated(train, calibration, settings).write().overwrite().save(f"{path}/model")
        scored = with_probability(PipelineModel.load(f"{path}/model"), held_out).select("p_real", "real").persist()
        calibration_table(scored).write.mode("overwrite").parquet(f"{path}/calibration")
        mean_cost(scored, costs).write.mode("overwrite").parquet(f"{path}/cost")
        scored.unpersist()
    return PipelineModel.load(f"{path}/model")


def mean_cost(scored: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Reports, their expected and their actual mean cost under triage."""
    action, expected = cheapest_action(F.col("p_real"), costs)
    actual = (F.when(action == "verificar", costs.verification)
              .when(action == "despachar", costs.in_vain * (1 - F.col("real"))).otherwise(costs.missed * F.col("real")))
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(expected).alias("expected_cost"), F.avg(actual).alias("actual_cost"))


def triage_report(spark: SparkSession, tables_dir: str, settings: CalibratedSettings = CalibratedSettings()) -> tuple[DataFrame, DataFrame]:
    """Calibration groups and mean cost of the stored model on held-out reports."""
    triage_model(spark, tables_dir, settings)
    path = _folder(spark, tables_dir, settings)
    return spark.read.parquet(f"{path}/calibration"), spark.read.parquet(f"{path}/cost")


def triage_new_requests(spark: SparkSession, tables_dir: str, settings: CalibratedSettings = CalibratedSettings(),
                        costs: Costs = Costs()) -> DataFrame:
    """What to do about every new request, by the least expected cost; the table is stored."""
    model = triage_model(spark, tables_dir, settings, costs)
    scored = with_probability(model, scan_requests(spark, table_path(tables_dir, REQUESTS)))
    action, cost = cheapest_action(F.col("p_real"), costs)
    requests = storage.fingerprint(spark, table_path(tables_dir, REQUESTS))
    path = f"{_folder(spark, tables_dir, settings)}/triage-{requests}"
    scored.select("solicitud_id", "p_real", action.alias("decision"), cost.alias("expected_cost")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _folder(spark: SparkSession, tables_dir: str, settings: CalibratedSettings) -> str:
    reports = storage.fingerprint(spark, table_path(tables_dir, REPORTS))
    return work_dir(spark, "models", "triage", reports, f"{MODEL_LAYOUT}-{settings.tag}")
