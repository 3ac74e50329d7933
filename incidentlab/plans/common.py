"""Inputs shared by the report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.operators.cleaning import prepare
from incidentlab.sources.reports import scan_gazetteer, scan_reports, table_path

REPORTS = "incident_reports"
GAZETTEER = "gazetteer"
FEED = "intake_feed"
REQUESTS = "scoring_requests"


def raw_reports(spark: SparkSession, tables_dir: str, with_row_id: bool = False) -> DataFrame:
    return scan_reports(spark, table_path(tables_dir, REPORTS), with_row_id)


def cleaned_reports(spark: SparkSession, tables_dir: str, with_row_id: bool = False) -> DataFrame:
    """The standard cleaned table: duplicates and pre-2022 rows out, ``real`` added."""
    return prepare(raw_reports(spark, tables_dir, with_row_id))


def gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_gazetteer(spark, table_path(tables_dir, GAZETTEER))


def is_test_folio(col: str = "folio"):
    """Deterministic holdout: reports whose id ends in 0 or 5 (a fifth of them)."""
    return F.coalesce(F.substring(F.col(col), -1, 1).isin("0", "5"), F.lit(False))
