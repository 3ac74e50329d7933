"""Cleaning, profiling and association queries over the report table.

Each function takes a session and the folder holding the Parquet tables,
and returns a lazy DataFrame.  All of them start from the same scan, so
Catalyst pushes the cleaning predicates and column pruning into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentlab.functions.calendar import BAND_ORDER, WEEKDAYS
from incidentlab.operators import association as assoc
from incidentlab.operators import profile as prof
from incidentlab.operators.cleaning import prepare, prepare_audit
from incidentlab.plans.common import cleaned_reports, raw_reports
from incidentlab.session import input_tag, work_dir
from incidentlab.sources.reports import write_working_table

CATEGORICALS = ("codigo_cierre", "tipo_incidente_c4", "incidente_c4", "tipo_entrada",
                "alcaldia_catalogo", "dia_semana", "franja")
NUMERICS = ("hora", "mes", "anio", "latitud", "longitud", "tiempo_cierre_min")
NUMERICS_AND_TARGET = NUMERICS + ("real",)


def scan_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report table with its declared schema, every row unchanged."""
    return raw_reports(spark, tables_dir)


def clean_reports_audited(spark: SparkSession, tables_dir: str,
                          output_path: str | None = None) -> DataFrame:
    """Run the standard cleaning, write the cleaned table, return the audit log.

    The cleaned table is written as Parquet partitioned by year (to
    ``output_path``, or below the session's working folder).
    """
    raw = raw_reports(spark, tables_dir)
    path = output_path or work_dir(spark, "cleaned", input_tag(tables_dir))
    write_working_table(prepare(raw), path)
    return prepare_audit(raw)


def rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of real reports per intake channel, largest channels first."""
    return assoc.rate_by_group(cleaned_reports(spark, tables_dir), "tipo_entrada", rank_by="n")


def rate_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of real reports per borough, least reliable first."""
    return assoc.rate_by_group(cleaned_reports(spark, tables_dir), "alcaldia_catalogo",
                               rank_by="pct_real")


def rate_by_day_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of real reports per day band, in band order."""
    return assoc.rate_by_group(cleaned_reports(spark, tables_dir), "franja", rank_by="order",
                               order=BAND_ORDER)


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24 equal-width bins of the hour of day."""
    return prof.histogram(cleaned_reports(spark, tables_dir), "hora", 24)


def ordered_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of day bands and weekdays in their natural order."""
    return prof.ordered_counts(cleaned_reports(spark, tables_dir),
                               {"franja": BAND_ORDER, "dia_semana": WEEKDAYS})


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of real and not-real reports, and their ratio."""
    return prof.class_balance(cleaned_reports(spark, tables_dir), "real")


def spearman_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman correlation of the numeric columns and the target."""
    return assoc.spearman_matrix(cleaned_reports(spark, tables_dir), NUMERICS_AND_TARGET)


def contingency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough x channel counts, zero-filled."""
    return assoc.contingency(cleaned_reports(spark, tables_dir), "alcaldia_catalogo", "tipo_entrada")


def chi_square_cramers_v(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square independence test and Cramér's V of borough x channel."""
    return assoc.chi_square_cramers_v(cleaned_reports(spark, tables_dir),
                                      "alcaldia_catalogo", "tipo_entrada")


def category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per borough, the share of each of the five main non-dominant channels."""
    return assoc.category_mix(cleaned_reports(spark, tables_dir), "alcaldia_catalogo",
                              "tipo_entrada", top=5)


def row_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-band profile of each channel with at least 100 reports."""
    return assoc.row_profile(cleaned_reports(spark, tables_dir), "tipo_entrada", "franja",
                             BAND_ORDER, min_n=100)


def approx_category_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct counts of the categorical columns and folio."""
    return prof.approx_category_cardinality(cleaned_reports(spark, tables_dir),
                                            ("folio",) + CATEGORICALS)


def approx_numeric_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles of the numeric columns."""
    return prof.approx_numeric_quartiles(cleaned_reports(spark, tables_dir), NUMERICS)


def data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, null counts, range and distinct values of every cleaned column."""
    return prof.data_dictionary(cleaned_reports(spark, tables_dir))


def category_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values of each categorical column."""
    return prof.category_cardinality(cleaned_reports(spark, tables_dir), CATEGORICALS)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-12 value frequencies per categorical column of the raw table."""
    return prof.value_counts(raw_reports(spark, tables_dir), CATEGORICALS, top=12)


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles, max of the numeric columns and target."""
    return prof.describe_numeric(cleaned_reports(spark, tables_dir), NUMERICS_AND_TARGET)


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the cleaned table that have nulls, most missing first."""
    return prof.missing_report(cleaned_reports(spark, tables_dir))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows and repeated folios of the cleaned table."""
    return prof.duplicate_report(cleaned_reports(spark, tables_dir), "folio")


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution summary with skewness and kurtosis of the numeric columns."""
    return prof.numeric_summary(cleaned_reports(spark, tables_dir), NUMERICS)


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper IQR fence of minutes to close and the outliers above it."""
    return prof.iqr_outliers(cleaned_reports(spark, tables_dir), "tiempo_cierre_min", 1.5)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of minutes to close."""
    return prof.box_stats(cleaned_reports(spark, tables_dir), "tiempo_cierre_min")


def clip_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes to close capped at 1.2 times the upper fence, row by row."""
    return prof.clip_upper(cleaned_reports(spark, tables_dir), "tiempo_cierre_min", 1.2)

