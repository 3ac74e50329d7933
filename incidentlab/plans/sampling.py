"""Sampling and split queries over the cleaned reports.

Row identity is the source file and row position, so repeated rows are
distinct rows and the choice does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.operators import sampling as smp
from incidentlab.plans.common import cleaned_reports
from incidentlab.sources.reports import ROW_ID_COLS


def sample_n(spark: SparkSession, tables_dir: str, n: int = 8000, seed: int = 42) -> DataFrame:
    df = cleaned_reports(spark, tables_dir, with_row_id=True)
    return smp.sample_n(df, n, ROW_ID_COLS, seed).select("folio", "latitud", "longitud", "real")


def stratified_split(spark: SparkSession, tables_dir: str, test: float = 0.2,
                     seed: int = 42) -> DataFrame:
    df = cleaned_reports(spark, tables_dir, with_row_id=True)
    return smp.stratified_split(df, "real", ROW_ID_COLS, test, seed).select("folio", "real", "split")


def stratified_subsample(spark: SparkSession, tables_dir: str, n: int = 80_000,
                         seed: int = 42) -> DataFrame:
    df = cleaned_reports(spark, tables_dir, with_row_id=True)
    return smp.stratified_subsample(df, "real", ROW_ID_COLS, n, seed).select("folio", "real")


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    df = cleaned_reports(spark, tables_dir, with_row_id=True)
    return smp.stratified_folds(df, "real", ROW_ID_COLS, k, seed).select(
        "folio", "real", F.col("fold").cast("int"))
