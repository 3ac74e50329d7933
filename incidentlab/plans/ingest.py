"""Batch ingest of the live intake feed into the working table.

Reads the raw deliveries with a declared schema, keeps each report's latest
delivery and upserts it into the stored state by folio.  State, working table
(valid closed reports) and quarantine (invalid states with reasons) are
partitioned by year of creation.  A new version writes only the years that its
deliveries touch; a small table of years and versions, written last, commits it
and tells where the files of every other year already are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlab.functions.calendar import parse_time
from incidentlab.functions.frames import checkpointed
from incidentlab.operators import intake
from incidentlab.plans.common import FEED
from incidentlab.session import input_tag, work_dir
from incidentlab.sources import storage
from incidentlab.sources.reports import enforce_schema, table_path


_YEARS = "part int, v int"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return enforce_schema(spark.read.parquet(path), intake.FEED_SCHEMA)


def feed_store(spark: SparkSession, tables_dir: str, kind: str) -> str:
    return work_dir(spark, "intake_by_year", kind, input_tag(table_path(tables_dir, FEED)))


def _by_year(state: DataFrame) -> DataFrame:
    """``state`` with part, its year of creation (0 if that cannot be read)."""
    return state.withColumn("part", F.coalesce(F.year(parse_time(F.col("fecha_creacion"))), F.lit(0)))


def _read_years(spark: SparkSession, base: str, table: str, schema: T.StructType, year: str,
                versions: dict[int, int]) -> DataFrame:
    """Rows of ``table`` in the given version of each year; other folders are pruned."""
    fields = [f for f in schema.fields if f.name != year]
    rows = spark.read.schema(T.StructType([
        *fields, T.StructField("v", T.IntegerType()), T.StructField(year, T.IntegerType())])).parquet(f"{base}/{table}")
    wanted = F.lit(False)
    for part, version in versions.items():
        wanted = wanted | ((F.col("v") == version) & (F.col(year) == part))
    return rows.where(wanted)


def year_versions(spark: SparkSession, commit: str | None) -> dict[int, int]:
    """The version that holds each year's files, one entry per year."""
    return {r["part"]: r["v"] for r in spark.read.schema(_YEARS).parquet(commit).collect()} if commit else {}


def publish(spark: SparkSession, deliveries: DataFrame, base: str, version: int, previous: str | None) -> str:
    """Upsert ``deliveries`` into the tables of the ``previous`` commit; returns the commit of ``version``.

    Years without a delivery keep their files.  A report whose year of creation
    was corrected leaves its old year, which is then rewritten as well.
    """
    incoming = checkpointed(_by_year(intake.latest_state(deliveries)))
    kept = year_versions(spark, previous)
    touched, state = incoming.select("part"), incoming
    if kept:
        stored = _read_years(spark, base, "state", intake.FEED_SCHEMA, "part", kept)
        again = incoming.select(F.col("folio").alias("_folio"))
        touched = touched.union(stored.join(again, F.col("folio").eqNullSafe(F.col("_folio")), "left_semi").select("part"))
    years = [r["part"] for r in touched.distinct().collect()]
    if kept:
        state = _by_year(intake.merge_states(stored.where(F.col("part").isin(years)), incoming))
    state.write.mode("overwrite").partitionBy("part").parquet(f"{base}/state/v={version}")
    written = _read_years(spark, base, "state", intake.FEED_SCHEMA, "part", dict.fromkeys(years, version))
    classified = intake.classify(written)
    intake.working_table(classified).write.mode("overwrite").partitionBy("anio").parquet(f"{base}/working/v={version}")
    (_by_year(intake.quarantine(classified)).write.mode("overwrite").partitionBy("part")
     .parquet(f"{base}/quarantine/v={version}"))
    # Spark's marker of this last write commits all three tables at once.
    commit = storage.version_path(base, version)
    spark.createDataFrame(sorted((kept | dict.fromkeys(years, version)).items()), _YEARS).coalesce(1).write.mode(
        "overwrite").parquet(commit)
    return commit


def read_working(spark: SparkSession, base: str, commit: str | None) -> DataFrame:
    """The working table as of ``commit``."""
    schema = intake.working_table(intake.classify(spark.createDataFrame([], intake.FEED_SCHEMA))).schema
    if commit is None:
        return spark.createDataFrame([], schema)
    return _read_years(spark, base, "working", schema, "anio", year_versions(spark, commit)).select(
        *intake.WORKING_COLUMNS)


def ingest_intake_feed(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the whole feed into the stored state and return the working table."""
    base = store or feed_store(spark, tables_dir, "batch")
    version = (storage.versions(spark, base) or [0])[-1] + 1
    feed = read_feed(spark, table_path(tables_dir, FEED))
    return read_working(spark, base, publish(spark, feed, base, version, storage.latest(spark, base)))
