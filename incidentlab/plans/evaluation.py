"""Evaluation queries over a held-out fifth of the cleaned reports.

The holdout is deterministic (reports whose id ends in 0 or 5) and the
scores come from the group-rate scorer fitted on the other reports: the
training rate of ``real`` per (incident subtype, intake channel).  These
queries exercise the evaluation operators on a scorer whose every number
can be re-derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.functions.frames import with_scalars
from incidentlab.ml.group_rate import fit_group_rate, fit_majority
from incidentlab.operators import evaluation as ev
from incidentlab.operators.sampling import sample_n
from incidentlab.plans.common import cleaned_reports, is_test_folio
from incidentlab.sources.reports import ROW_ID_COLS

SCORER_KEYS = ("incidente_c4", "tipo_entrada")
MODEL_INPUTS = ("hora", "mes", "anio", "latitud", "longitud", "tipo_incidente_c4", "incidente_c4",
                "tipo_entrada", "alcaldia_catalogo", "dia_semana", "franja")


def holdout(spark: SparkSession, tables_dir: str, with_row_id: bool = False):
    cleaned = cleaned_reports(spark, tables_dir, with_row_id)
    test = is_test_folio()
    return cleaned.where(~test), cleaned.where(test)


def scored_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = holdout(spark, tables_dir)
    return fit_group_rate(train, SCORER_KEYS).transform(test)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_matrix(scored_test_rows(spark, tables_dir))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.classification_metrics(scored_test_rows(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.classification_report(scored_test_rows(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_curve(scored_test_rows(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_auc(scored_test_rows(spark, tables_dir))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = holdout(spark, tables_dir)
    return ev.compare_models({
        "stand_in": fit_group_rate(train, SCORER_KEYS).transform(test),
        "baseline": fit_majority(train).transform(test),
    })


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The always-majority baseline on the holdout: AUC is 0.5 by construction."""
    train, test = holdout(spark, tables_dir)
    model = fit_majority(train)
    scored = model.transform(test)
    m = ev.classification_metrics(scored)
    a = ev.roc_auc(scored)
    return (with_scalars(with_scalars(m, a), model.majority)
            .select(F.col("_major").cast("int").alias("majority"), "accuracy", "macro_f1",
                    "weighted_f1", "auc"))


def permutation_importance(spark: SparkSession, tables_dir: str, n: int = 20_000,
                           repeats: int = 5, seed: int = 42) -> DataFrame:
    """Macro-F1 drop per permuted input on a seeded sample of min(n, test) test rows."""
    train, test = holdout(spark, tables_dir, with_row_id=True)
    model = fit_group_rate(train, SCORER_KEYS)
    rows = sample_n(test, n, ROW_ID_COLS, seed)
    return ev.permutation_importance(model.transform, rows, MODEL_INPUTS, ROW_ID_COLS,
                                     repeats=repeats, seed=seed)


def error_rate_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.error_rate_by_group(scored_test_rows(spark, tables_dir), "tipo_entrada", min_n=100)


def false_negatives_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.false_negatives_by_group(scored_test_rows(spark, tables_dir), "tipo_entrada", top=6)
