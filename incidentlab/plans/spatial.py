"""Spatial queries: projection, neighbour counts, k-distance and DBSCAN labels.

All of them work on the cleaned reports with coordinates, projected to
local metres.  The DBSCAN labelling of a table is written once below the
session's working folder (keyed by the input files and the parameters) and
read back by the cluster description queries, so describing, naming and
validating the hot spots does not recluster.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.functions import geo
from incidentlab.functions.frames import explode_ranges, shuffled
from incidentlab.functions.ranking import running_total
from incidentlab.operators import spatial as sp
from incidentlab.operators import hotspots as hs
from incidentlab.operators.sampling import sample_n
from incidentlab.plans.common import REPORTS, REQUESTS, cleaned_reports, gazetteer
from incidentlab.session import work_dir
from incidentlab.sources import storage
from incidentlab.sources.reports import ROW_ID_COLS, scan_requests, table_path

EPS = 150.0
MIN_SAMPLES = 200
K = 200
#: Layout of the materialised labelled table; part of its storage key.
LABELS_LAYOUT = "v4"


def _located(spark: SparkSession, tables_dir: str, with_row_id: bool = False) -> DataFrame:
    df = cleaned_reports(spark, tables_dir, with_row_id)
    return geo.project_to_metres(
        df.where(F.col("latitud").isNotNull() & F.col("longitud").isNotNull()))


def project_to_metres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _located(spark, tables_dir).select("folio", "x", "y")


def unproject(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.unproject(_located(spark, tables_dir)).select("folio", "lat", "lon")


def radius_neighbours(spark: SparkSession, tables_dir: str, eps: float = EPS) -> DataFrame:
    """Reports within eps of each report, itself and exact repeats included."""
    rows = _located(spark, tables_dir)
    points = sp.weighted_points(rows)
    return (sp.join_places(rows, sp.radius_counts(points, eps), points)
            .select("folio", "latitud", "longitud", F.col("count").cast("bigint").alias("neighbours")))


def k_distance_curve(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Every report's k-th nearest distance, as an ascending curve (position, kdist)."""
    rows = _located(spark, tables_dir)
    pts = sp.weighted_points(rows)
    kd = sp.k_distance(pts, k).join(shuffled(pts), ["x", "y"])
    values = kd.groupBy("kdist").agg(F.sum(sp.W).alias("_n"))
    cum = running_total(values, "kdist", "_n", out="_end")
    return explode_ranges(cum.withColumn("_start", F.col("_end") - F.col("_n") + 1),
                          "_start", "_end", "position").select(
        F.col("position").cast("bigint"), "kdist")


def dense_share(spark: SparkSession, tables_dir: str, eps: float = EPS, k: int = MIN_SAMPLES) -> DataFrame:
    """Share of reports with at least k reports within eps (k-distance <= eps)."""
    pts = sp.weighted_points(_located(spark, tables_dir))
    flags = sp.dense_points(pts, eps, k).join(shuffled(pts), ["x", "y"])
    return flags.agg(
        F.lit(float(eps)).alias("eps"), F.lit(int(k)).alias("k"),
        F.sum(sp.W).cast("bigint").alias("n"),
        F.sum(F.when(F.col("dense"), F.col(sp.W)).otherwise(0)).cast("bigint").alias("dense"),
    ).withColumn("share", F.try_divide(F.col("dense").cast("double"), F.col("n")))


def dbscan_labels(rows: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Every row with its cluster (-1 is noise) and whether it is a core row (rows need x, y, folio)."""
    pts = sp.weighted_points(rows, extra=[F.min("folio").alias("key")])
    labels = sp.dbscan_points(pts, eps, min_samples, key="key")
    return sp.join_places(rows, labels.select("x", "y", "cluster", "core"), pts)


def labelled_reports(spark: SparkSession, tables_dir: str, eps: float = EPS,
                     min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Cleaned located reports with their DBSCAN cluster, materialised once.

    Columns: folio, anio, mes, latitud, longitud, x, y, real, incidente_c4,
    alcaldia_catalogo, franja, the source row identity, cluster and core.
    """
    src = table_path(tables_dir, REPORTS)
    tag = f"{LABELS_LAYOUT}-{storage.fingerprint(spark, src)}-{eps:g}-{min_samples}"
    path = work_dir(spark, "dbscan", tag)
    done = os.path.join(path, "_SUCCESS")
    if not _exists(spark, done):
        rows = _located(spark, tables_dir, with_row_id=True).select(
            "folio", "anio", "mes", "latitud", "longitud", "x", "y", "real", "incidente_c4",
            "alcaldia_catalogo", "franja", *ROW_ID_COLS)
        dbscan_labels(rows, eps, min_samples).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def hotspot_index(spark: SparkSession, tables_dir: str, eps: float = EPS, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """The core points of all hot spots, stored once so that new points can be placed at any time."""
    labelled = labelled_reports(spark, tables_dir, eps, min_samples)
    tag = f"{LABELS_LAYOUT}-{storage.fingerprint(spark, table_path(tables_dir, REPORTS))}-{eps:g}-{min_samples}"
    path = work_dir(spark, "hotspot_index", tag)
    if not _exists(spark, os.path.join(path, "_SUCCESS")):
        sp.core_index(labelled.where("core"), eps).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def requests_in_hotspots(spark: SparkSession, tables_dir: str, eps: float = EPS,
                         min_samples: int = MIN_SAMPLES) -> DataFrame:
    """The hot spot of every new request, and whether reports there are real less often than in the city.

    Requests are placed by the stored core points and never change the hot spots.
    """
    requests = geo.project_to_metres(scan_requests(spark, table_path(tables_dir, REQUESTS)))
    placed = sp.lowest_cluster(requests.where("x IS NOT NULL AND y IS NOT NULL"),
                               hotspot_index(spark, tables_dir, eps, min_samples), eps)
    return hs.place_in_clusters(requests, placed, labelled_reports(spark, tables_dir, eps, min_samples), "solicitud_id")


def dbscan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DBSCAN label of every cleaned report; null for reports without coordinates."""
    labelled = labelled_reports(spark, tables_dir)
    missing = (cleaned_reports(spark, tables_dir)
               .where(F.col("latitud").isNull() | F.col("longitud").isNull())
               .select("folio", "latitud", "longitud", F.lit(None).cast("bigint").alias("cluster")))
    return (labelled.select("folio", "latitud", "longitud", F.col("cluster").cast("bigint"))
            .unionByName(missing))


def cluster_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of clusters and the count and share of clustered and noise reports."""
    return hs.cluster_overview(labelled_reports(spark, tables_dir))


def cluster_profile(spark: SparkSession, tables_dir: str, top: int = 12) -> DataFrame:
    """The twelve largest hot spots: size, centroid, % real and modal fields."""
    return hs.cluster_profile(labelled_reports(spark, tables_dir), top)


def cluster_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corridor or crossing/zone for every hot spot."""
    return hs.cluster_shape(labelled_reports(spark, tables_dir))


def name_clusters(spark: SparkSession, tables_dir: str, top: int = 12) -> DataFrame:
    """Road names for the twelve largest hot spots from the gazetteer."""
    profile = hs.cluster_profile(labelled_reports(spark, tables_dir), top)
    return hs.name_clusters(profile, gazetteer(spark, tables_dir))


def silhouette(spark: SparkSession, tables_dir: str, n: int = 20_000, seed: int = 42) -> DataFrame:
    """Mean silhouette over a seeded uniform sample of min(n, clustered) reports."""
    clustered = labelled_reports(spark, tables_dir).where(F.col("cluster") >= 0)
    sample = sample_n(clustered, n, ROW_ID_COLS, seed).select("x", "y", "cluster")
    return hs.silhouette(sample)


def cluster_rate_band(spark: SparkSession, tables_dir: str, min_n: int = 200) -> DataFrame:
    """Spread of % real across hot spots with at least min_n reports."""
    return hs.cluster_rate_band(labelled_reports(spark, tables_dir), min_n)


def cluster_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly reports and % real of every hot spot, to see whether it is growing."""
    return hs.cluster_trend(labelled_reports(spark, tables_dir))


def dense_vs_noise_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """% real inside hot spots against % real in noise."""
    return hs.dense_vs_noise_rate(labelled_reports(spark, tables_dir))


def hotspot_points(spark: SparkSession, tables_dir: str, top: int = 12) -> DataFrame:
    """The map layer: every clustered report with its hot spot's description."""
    labelled = labelled_reports(spark, tables_dir)
    names = hs.name_clusters(hs.cluster_profile(labelled, top), gazetteer(spark, tables_dir))
    return hs.hotspot_points(labelled, names)
