"""Queries about what else was going on when a report came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.functions import geo
from incidentlab.operators.incidents import micros, nearest_open
from incidentlab.plans.common import raw_reports

#: A duplicate repeats an incident at most this far away.
SAME_PLACE_M = 150.0


def link_duplicate_reports(spark: SparkSession, tables_dir: str, max_m: float = SAME_PLACE_M) -> DataFrame:
    """Every report closed as a duplicate with the confirmed incident that it repeats.

    That is the nearest one that was still open when the duplicate came in.
    """
    rows = geo.project_to_metres(raw_reports(spark, tables_dir)).select(
        F.col("folio").alias("id"), micros(F.col("fecha_creacion")).alias("t"), "x", "y", "codigo_cierre",
        F.round(F.col("tiempo_cierre_min") * 60_000_000).cast("long").alias("lasted"))
    confirmed = rows.where("codigo_cierre = 'A' AND lasted IS NOT NULL").withColumn("end", F.col("t") + F.col("lasted"))
    linked = nearest_open(rows.where("codigo_cierre = 'D'"), confirmed, max_m)
    created = F.timestamp_add("MICROSECOND", F.col("t"), F.lit("1970-01-01").cast("timestamp_ntz"))
    return linked.select(
        F.col("id").alias("folio"), created.alias("fecha_creacion"), F.col("found_id").alias("original_folio"),
        "distance_m", ((F.col("t") - F.col("found_t")) / 60_000_000).alias("minutes_after"))
