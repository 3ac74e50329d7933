"""Describe, name and validate DBSCAN hot spots.

Inputs are labelled rows (one per report) with ``cluster`` (-1 noise),
coordinates in degrees and metres, the target and the categorical fields.
Per-cluster statistics are ``groupBy`` aggregations (map-side combined, so
one huge cluster is fine); the per-cluster tables joined back to rows hold
one row per cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlab.functions import geo
from incidentlab.functions.frames import with_scalars
from incidentlab.functions.quantiles import exact_quantiles


def _mode(col: str):
    """Most frequent non-null value, ties to the smallest."""
    return F.mode(col, deterministic=True)


def cluster_overview(labelled: DataFrame) -> DataFrame:
    """Number of clusters; count and share of clustered and noise rows."""
    lab = labelled.where(F.col("cluster").isNotNull())
    clusters = (lab.where(F.col("cluster") >= 0).groupBy("cluster").agg(F.lit(1).alias("_one"))
                .agg(F.count(F.lit(1)).alias("clusters")))
    counts = lab.agg(F.count_if(F.col("cluster") >= 0).alias("clustered"),
                     F.count_if(F.col("cluster") < 0).alias("noise"), F.count(F.lit(1)).alias("_n"))
    return with_scalars(counts, clusters).select(
        F.col("clusters").cast("bigint"), F.col("clustered").cast("bigint"), F.col("noise").cast("bigint"),
        F.try_divide(F.lit(100.0) * F.col("clustered"), F.col("_n")).alias("clustered_pct"),
        F.try_divide(F.lit(100.0) * F.col("noise"), F.col("_n")).alias("noise_pct"))


def cluster_stats(labelled: DataFrame) -> DataFrame:
    """Per cluster: n, centroid, % real and the modal borough, incident and band."""
    return (labelled.where(F.col("cluster") >= 0).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg("latitud").alias("centroid_lat"),
        F.avg("longitud").alias("centroid_lon"),
        (F.lit(100.0) * F.avg(F.col("real").cast("double"))).alias("pct_real"),
        _mode("alcaldia_catalogo").alias("alcaldia"), _mode("incidente_c4").alias("incidente"),
        _mode("franja").alias("franja")))


def cluster_profile(labelled: DataFrame, top: int = 12) -> DataFrame:
    """The ``top`` largest clusters (ties by number) with their statistics."""
    stats = cluster_stats(labelled)
    w = Window.orderBy(F.desc("n"), "cluster")  # one row per cluster
    return (stats.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
            .select("rank", F.col("cluster").cast("bigint"), F.col("n").cast("bigint"), "centroid_lat",
                    "centroid_lon", "pct_real", "alcaldia", "incidente", "franja"))


def cluster_shape(labelled: DataFrame, min_elongation: float = 3.0,
                  min_length: float = 1000.0) -> DataFrame:
    """Corridor or crossing/zone from the spread of each cluster along its main axis.

    Eigenvalues of the sample covariance give the elongation
    sqrt(l1 / l2); the main axis angle is atan2(2 c, vx - vy) / 2 and the
    length is the extent of the rows projected on it.
    """
    rows = labelled.where(F.col("cluster") >= 0)
    mom = rows.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"),
        F.covar_samp("x", "y").alias("c"))
    half = (F.col("vx") + F.col("vy")) / 2
    root = F.sqrt((F.col("vx") - F.col("vy")) * (F.col("vx") - F.col("vy")) / 4 + F.col("c") * F.col("c"))
    mom = (mom.withColumn("l1", half + root).withColumn("l2", half - root)
           .withColumn("theta", F.coalesce(F.atan2(2 * F.col("c"), F.col("vx") - F.col("vy")) / 2,
                                           F.lit(0.0))))
    # One row per cluster joined back to its rows.
    proj = (rows.join(mom.select("cluster", "theta"), "cluster")
            .withColumn("_p", F.col("x") * F.cos("theta") + F.col("y") * F.sin("theta"))
            .groupBy("cluster").agg((F.max("_p") - F.min("_p")).alias("length_m")))
    # A minor variance this small next to the major one is rounding error of points on a line.
    flat = F.coalesce(F.col("l2") <= 1e-9 * F.col("l1"), F.lit(False))
    elong = F.when(~flat & (F.col("l2") > 0), F.sqrt(F.col("l1") / F.col("l2")))
    long_enough = F.col("length_m") >= min_length
    corridor = (F.coalesce(elong >= min_elongation, F.lit(False)) | flat) & long_enough
    return (mom.join(proj, "cluster")
            .select(F.col("cluster").cast("bigint"), F.col("n").cast("bigint"), elong.alias("elongation"),
                    F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("length_m")).alias("length_m"),
                    F.when(corridor & (F.col("n") > 1), "corredor").otherwise("cruce/zona").alias("kind")))


def name_clusters(profile: DataFrame, gazetteer: DataFrame, max_m: float = 1000.0) -> DataFrame:
    """Nearest gazetteer place within ``max_m`` of each centroid, else a borough label.

    Places and centroids are put on a grid of ``max_m`` cells and matched on
    the 3 x 3 neighbourhood, so the gazetteer is never paired with every
    centroid.  A place without a road is shown as its borough and
    coordinates; no place gives 'Zona densa (<borough>)'.
    """
    cell = F.lit(max_m)
    places = (gazetteer.select("lugar_id", "lat", "lon", "alcaldia", "road")
              .withColumn("px", geo.to_x(F.col("lon"))).withColumn("py", geo.to_y(F.col("lat")))
              .withColumn("gx", F.floor(F.col("px") / cell)).withColumn("gy", F.floor(F.col("py") / cell)))
    cent = (profile.select("cluster", "centroid_lat", "centroid_lon", "alcaldia")
            .withColumn("cx", geo.to_x(F.col("centroid_lon")))
            .withColumn("cy", geo.to_y(F.col("centroid_lat"))))
    stencil = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"))
                        for a in (-1, 0, 1) for b in (-1, 0, 1)])
    probes = (cent.select("*", F.inline(stencil))
              .withColumn("gx", F.floor(F.col("cx") / cell) + F.col("dx"))
              .withColumn("gy", F.floor(F.col("cy") / cell) + F.col("dy")))
    dist = F.sqrt((F.col("px") - F.col("cx")) ** 2 + (F.col("py") - F.col("cy")) ** 2)
    matches = (probes.join(places.withColumnRenamed("alcaldia", "p_alcaldia"), ["gx", "gy"])
               .withColumn("distance_m", dist).where(F.col("distance_m") <= max_m))
    best = matches.groupBy("cluster").agg(
        F.min_by(F.struct("lugar_id", "distance_m", "road", "p_alcaldia", "lat", "lon"),
                 F.struct("distance_m", "lugar_id")).alias("b"))
    label_no_road = F.format_string("%s (%.3f, %.3f)", F.col("b.p_alcaldia"), F.col("b.lat"), F.col("b.lon"))
    return (profile.select("cluster", "alcaldia").join(best, "cluster", "left")
            .select(F.col("cluster").cast("bigint"), F.col("b.lugar_id").alias("lugar_id"),
                    F.col("b.distance_m").alias("distance_m"),
                    F.when(F.col("b").isNull(), F.format_string("Zona densa (%s)", F.col("alcaldia")))
                    .when(F.col("b.road").isNull(), label_no_road)
                    .otherwise(F.col("b.road")).alias("name")))


def cluster_rate_band(labelled: DataFrame, min_n: int = 200) -> DataFrame:
    """Spread of % real over clusters with at least ``min_n`` rows, against the global rate."""
    lab = labelled.where(F.col("cluster").isNotNull())
    glob = lab.agg((F.lit(100.0) * F.avg(F.col("real").cast("double"))).alias("global_pct"))
    per = (lab.where(F.col("cluster") >= 0).groupBy("cluster")
           .agg(F.count(F.lit(1)).alias("n"), (F.lit(100.0) * F.avg(F.col("real").cast("double"))).alias("pct"))
           .where(F.col("n") >= min_n))
    spread = with_scalars(per, glob).agg(
        F.count(F.lit(1)).alias("clusters"), F.min("pct").alias("min_pct"), F.max("pct").alias("max_pct"),
        F.count_if(F.col("pct") > F.col("global_pct")).alias("above"),
        F.count_if(F.col("pct") < F.col("global_pct")).alias("below"))
    med = exact_quantiles(per.select(F.col("pct").alias("v")), [], "v", [0.5], ["median_pct"])
    out = with_scalars(with_scalars(spread, glob), med)
    return out.select(F.col("clusters").cast("bigint"), "min_pct", "median_pct", "max_pct",
                      F.col("above").cast("bigint"), F.col("below").cast("bigint"), "global_pct")


def cluster_trend(labelled: DataFrame) -> DataFrame:
    """Reports and % real of every cluster in every month that has labelled rows.

    Months without a report of the cluster have n = 0 and no rate.
    """
    months = labelled.agg(F.collect_set(F.struct("anio", "mes")).alias("_months"))  # one entry per calendar month
    clustered = labelled.where(F.col("cluster") >= 0)
    every = (with_scalars(clustered.select("cluster").distinct(), months)
             .select("cluster", F.inline("_months")))
    counts = clustered.groupBy("cluster", "anio", "mes").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("real").cast("bigint")).alias("real"))
    return (every.join(counts, ["cluster", "anio", "mes"], "left")
            .select(F.col("cluster").cast("bigint"), "anio", "mes", F.coalesce("n", F.lit(0)).alias("n"),
                    F.coalesce("real", F.lit(0)).alias("real"))
            .withColumn("pct_real", F.try_divide(F.lit(100.0) * F.col("real"), F.col("n"))))


def place_in_clusters(requests: DataFrame, placed: DataFrame, labelled: DataFrame, key: str) -> DataFrame:
    """Each request with its cluster and whether reports there are real less often than overall.

    ``placed`` has x, y and cluster of the points that lie in one.  A request outside
    all clusters has cluster -1, one without coordinates has none.
    """
    overall = labelled.where(F.col("cluster").isNotNull()).agg(
        (F.lit(100.0) * F.avg(F.col("real").cast("double"))).alias("overall_pct"))
    rates = with_scalars(cluster_stats(labelled).select("cluster", "n", "pct_real"), overall)
    located = F.col("x").isNotNull() & F.col("y").isNotNull()
    return (requests.select(key, "x", "y").join(placed, ["x", "y"], "left")
            .withColumn("cluster", F.when(located, F.coalesce("cluster", F.lit(-1)))).join(rates, "cluster", "left")
            .select(key, F.col("cluster").cast("bigint"), F.col("n").cast("bigint"), "pct_real",
                    (F.col("pct_real") < F.col("overall_pct")).alias("below_global")))


def dense_vs_noise_rate(labelled: DataFrame) -> DataFrame:
    """n and % real inside clusters and among noise rows."""
    lab = labelled.where(F.col("cluster").isNotNull())
    inside = F.col("cluster") >= 0
    agg = lab.agg(F.count_if(inside).alias("nc"), F.count_if(~inside).alias("nn"),
                  F.avg(F.when(inside, F.col("real").cast("double"))).alias("rc"),
                  F.avg(F.when(~inside, F.col("real").cast("double"))).alias("rn"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("cluster").alias("group"), F.col("nc").cast("bigint").alias("n"),
                 (F.lit(100.0) * F.col("rc")).alias("pct_real")),
        F.struct(F.lit("noise").alias("group"), F.col("nn").cast("bigint").alias("n"),
                 (F.lit(100.0) * F.col("rn")).alias("pct_real")))))


def hotspot_points(labelled: DataFrame, names: DataFrame) -> DataFrame:
    """Every clustered row with its cluster's incident, % real, borough and name."""
    stats = cluster_stats(labelled).select("cluster", "incidente", "pct_real", "alcaldia")
    return (labelled.where(F.col("cluster") >= 0).join(stats, "cluster")
            .join(names.select("cluster", "name"), "cluster", "left")
            .select("folio", "latitud", "longitud", F.col("cluster").cast("bigint"), "incidente",
                    "pct_real", "alcaldia", "name"))


# --------------------------------------------------------------------------- silhouette

_SIL_SCHEMA = T.StructType([T.StructField("w", T.LongType()), T.StructField("s", T.DoubleType())])


def silhouette(sample: DataFrame, chunks: int = 64) -> DataFrame:
    """Mean silhouette of a bounded sample of clustered rows (x, y, cluster).

    Identical coordinates of a cluster collapse into weighted points.  The
    collapsed sample (bounded by the caller's sample size) is broadcast and
    each task computes, for its share of points, the weighted mean distance
    to every cluster with NumPy, reducing to (weight, silhouette) at once;
    no pair is materialised.  a excludes the row itself; a row alone in its
    cluster scores 0, as does a = b = 0.  Fewer than two clusters give null.
    """
    spark = sample.sparkSession
    pts = sample.groupBy("x", "y", "cluster").agg(F.count(F.lit(1)).alias("w"))
    local = pts.toPandas()
    n_sampled = int(local["w"].sum()) if len(local) else 0
    clusters = np.unique(local["cluster"].to_numpy()) if len(local) else np.array([])
    if len(clusters) < 2:
        return spark.createDataFrame([(n_sampled, None)], "n_sampled bigint, silhouette double")
    cidx = {c: i for i, c in enumerate(clusters)}
    xy = local[["x", "y"]].to_numpy(dtype="float64")
    lab = np.array([cidx[c] for c in local["cluster"]])
    wts = local["w"].to_numpy(dtype="float64")
    totals = np.bincount(lab, weights=wts, minlength=len(clusters))
    shared = spark.sparkContext.broadcast((xy, lab, wts, totals))

    def score(batches):
        xy_all, lab_all, w_all, tot = shared.value
        onehot = np.zeros((len(lab_all), len(tot)))
        onehot[np.arange(len(lab_all)), lab_all] = w_all
        for pdf in batches:
            if pdf.empty:
                continue
            p = pdf[["x", "y"]].to_numpy(dtype="float64")
            own = np.array([cidx[c] for c in pdf["cluster"]])
            sums = np.empty((len(p), len(tot)))
            for lo in range(0, len(p), 256):
                blk = p[lo:lo + 256]
                d = np.sqrt(((blk[:, None, :] - xy_all[None, :, :]) ** 2).sum(-1))
                sums[lo:lo + 256] = d @ onehot
            own_tot = tot[own] - 1.0
            a = np.where(own_tot > 0, sums[np.arange(len(p)), own] / np.where(own_tot > 0, own_tot, 1), 0.0)
            means = sums / tot[None, :]
            means[np.arange(len(p)), own] = np.inf
            b = means.min(1)
            den = np.maximum(a, b)
            s = np.where((own_tot > 0) & (den > 0), (b - a) / np.where(den > 0, den, 1), 0.0)
            yield pd.DataFrame({"w": pdf["w"].astype("int64"), "s": s})

    scored = pts.repartition(chunks).mapInPandas(score, _SIL_SCHEMA)
    return scored.agg(F.lit(n_sampled).cast("bigint").alias("n_sampled"),
                      (F.sum(F.col("s") * F.col("w")) / F.sum("w")).alias("silhouette"))
