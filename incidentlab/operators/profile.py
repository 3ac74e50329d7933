"""Profiling of report tables: shape, types, frequencies and distributions.

Every operator returns a small long-form DataFrame.  Wide statistics over
many columns are computed in one aggregation where Spark allows it, and
per-value work goes through ``groupBy`` so map-side combining absorbs hot
values before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlab.functions.frames import with_scalars
from incidentlab.functions.quantiles import exact_quantiles, to_long

REPORT_NUMERICS = ("hora", "mes", "anio", "latitud", "longitud", "tiempo_cierre_min")
REPORT_CATEGORICALS = ("codigo_cierre", "tipo_incidente_c4", "incidente_c4", "tipo_entrada",
                       "alcaldia_catalogo", "dia_semana", "franja")


def _attach_total(small: DataFrame, df: DataFrame, name: str = "_total") -> DataFrame:
    """Attach the row count of ``df`` to ``small``."""
    return with_scalars(small, df.agg(F.count(F.lit(1)).alias(name)))


def stack_strings(df: DataFrame, cols: Sequence[str], name: str = "column_name",
                  value: str = "value") -> DataFrame:
    """(column_name, value as text) for every row and column; nulls kept."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value))
        for c in cols])).alias("kv")).select("kv.*")


def data_dictionary(df: DataFrame) -> DataFrame:
    """Per column, in table order: type, null counts, range as text, distinct values.

    Minimum and maximum compare in the column's own type (strings by code
    point).  Distinct values are counted exactly through a (column, value)
    aggregation rather than one distinct aggregate per column.
    """
    cols = df.columns
    stats = df.agg(*[x for c in cols for x in (
        F.count(c).alias(f"nn_{c}"),
        F.min(c).cast("string").alias(f"mn_{c}"),
        F.max(c).cast("string").alias(f"mx_{c}"))], F.count(F.lit(1)).alias("_rows"))
    meta = F.array(*[F.struct(
        F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
        F.col(f"nn_{c}").alias("non_null"), (F.col("_rows") - F.col(f"nn_{c}")).alias("nulls"),
        F.col(f"mn_{c}").alias("min_value"), F.col(f"mx_{c}").alias("max_value"))
        for i, c in enumerate(cols)])
    described = stats.select(F.inline(meta))
    distinct = (stack_strings(df, cols).where(F.col("value").isNotNull())
                .groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    return (described.join(distinct, "column_name", "left")
            .withColumn("distinct_values", F.coalesce("distinct_values", F.lit(0)).cast("bigint"))
            .select("position", "column_name", "data_type", "non_null", "nulls",
                    "min_value", "max_value", "distinct_values"))


def category_cardinality(df: DataFrame, cols: Sequence[str] = REPORT_CATEGORICALS) -> DataFrame:
    """Exact number of distinct non-null values per column (exact text)."""
    return (stack_strings(df, cols).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
            .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
            .join(F.broadcast(df.sparkSession.createDataFrame(
                [(c,) for c in cols], "column_name string")), "column_name", "right")
            .select("column_name",
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))


def approx_category_cardinality(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts; ``rsd`` 0.01 keeps the error well under 5 %."""
    agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("approx_distinct"))
        for c in cols])))


def value_counts(df: DataFrame, cols: Sequence[str] = REPORT_CATEGORICALS,
                 top: int | None = 12) -> DataFrame:
    """Frequency and percentage of each value, nulls included, most frequent first.

    Ties go to the smaller value by code point, null last.  ``top`` keeps the
    first ranks of each column (a per-column window limit).
    """
    counts = stack_strings(df, cols).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc_nulls_last("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return (_attach_total(ranked, df)
            .withColumn("pct", F.bround(F.lit(100.0) * F.col("count") / F.col("_total"), 2))
            .select("column_name", F.col("rank").cast("int"), "value", "count", "pct"))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column (non-null values)."""
    long = to_long(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    qs = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    return (_all_columns(df, cols).join(moments, "column_name", "left")
            .join(qs, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "std", "min", "q25", "q50", "q75", "max"))


def _all_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, mean, median, sample std, min, Q1, Q3, max, skewness, excess kurtosis.

    Skewness and kurtosis use population central moments; a zero variance
    gives null for both.
    """
    long = to_long(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.var_pop("value").alias("_var"),
        F.skewness("value").alias("_skew"), F.kurtosis("value").alias("_kurt"))
    qs = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75],
                         ["q1", "median", "q3"])
    zero = F.col("_var").isNull() | (F.col("_var") == 0)
    return (_all_columns(df, cols).join(moments, "column_name", "left")
            .join(qs, "column_name", "left")
            .select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    "mean", "median", "std", "min", "q1", "q3", "max",
                    F.when(~zero, F.col("_skew")).alias("skewness"),
                    F.when(~zero, F.col("_kurt")).alias("kurtosis")))


def approx_numeric_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Quartiles from a mergeable sketch; rank error below n / accuracy."""
    long = to_long(df, cols)
    agg = long.groupBy("column_name").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return agg.select("column_name", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))


def missing_report(df: DataFrame) -> DataFrame:
    """Null count and share of each column with nulls, most missing first."""
    def is_missing(c):
        col = F.col(c)
        if df.schema[c].dataType.typeName() in ("double", "float"):
            return col.isNull() | F.isnan(col)
        return col.isNull()
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(is_missing(c)).alias(f"n_{i}") for i, c in enumerate(df.columns)])
    long = agg.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("nulls"))
        for i, c in enumerate(df.columns)])))
    w = Window.orderBy(F.desc("nulls"), "column_name")  # at most one row per column
    return (long.where(F.col("nulls") > 0)
            .withColumn("pct", F.bround(F.lit(100.0) * F.col("nulls") / F.col("_rows"), 2))
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "column_name", "nulls", "pct"))


def duplicate_report(df: DataFrame, key: str = "folio") -> DataFrame:
    """Rows equal to an earlier row, and rows whose key appeared earlier.

    Group counts minus one, summed; nulls compare equal.  Both are
    map-side-combined aggregations, so a hot group of copies costs one row
    per task before the shuffle.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c")).agg(
        F.sum("_c").alias("rows"), F.sum(F.col("_c") - 1).alias("repeated_rows"))
    keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c")).agg(
        F.sum(F.col("_c") - 1).alias("repeated_folios"))
    return (with_scalars(rows, keys)
            .select(F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
                    F.coalesce("repeated_folios", F.lit(0)).cast("bigint").alias("repeated_folios")))


def _quartiles_one(df: DataFrame, col: str) -> DataFrame:
    long = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("value"))
    q = exact_quantiles(long, [], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"], with_count="n")
    # Always one row, also for a column without values.
    return q.agg(*[F.max(c).alias(c) for c in ("q1", "median", "q3")], F.coalesce(F.max("n"), F.lit(0)).alias("n"))


def iqr_outliers(df: DataFrame, col: str = "tiempo_cierre_min", k: float = 1.5) -> DataFrame:
    """Upper IQR fence and the count and share of values strictly above it."""
    q = (_quartiles_one(df, col).withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumn("fence", F.col("q3") + F.lit(k) * F.col("iqr")))
    counted = (with_scalars(df.where(F.col(col).isNotNull()).select(col), q.select("fence"))
               .agg(F.count_if(F.col(col) > F.col("fence")).alias("outliers")))
    return (with_scalars(q, counted)
            .select("q1", "q3", "iqr", "fence", "n",
                    F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"),
                    F.try_divide(F.lit(100.0) * F.col("outliers"), F.col("n")).alias("pct")))


def box_stats(df: DataFrame, col: str = "tiempo_cierre_min", k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within k IQR, fliers per side."""
    q = (_quartiles_one(df, col).withColumn("_lo", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1")))
         .withColumn("_hi", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))))
    v = F.col(col)
    agg = (with_scalars(df.where(v.isNotNull()).select(col), q.select("_lo", "_hi"))
           .agg(F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
                F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
                F.count_if(v < F.col("_lo")).alias("fliers_low"),
                F.count_if(v > F.col("_hi")).alias("fliers_high")))
    return (with_scalars(q, agg)
            .select("q1", "median", "q3", "lower_whisker", "upper_whisker",
                    F.col("fliers_low").cast("bigint"), F.col("fliers_high").cast("bigint")))


def clip_upper(df: DataFrame, col: str = "tiempo_cierre_min", factor: float = 1.2,
               k: float = 1.5, keep: Sequence[str] = ("folio",), out: str = "clipped") -> DataFrame:
    """Cap ``col`` at ``factor`` times the upper IQR fence; nulls stay null."""
    q = _quartiles_one(df, col).select(
        (F.lit(factor) * (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))).alias("_cap"))
    v = F.col(col)
    return (with_scalars(df, q)
            .select(*keep, col, F.when(v > F.col("_cap"), F.col("_cap")).otherwise(v).alias(out)))


def histogram(df: DataFrame, col: str = "hora", bins: int = 24) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin holds the maximum.

    Every bin appears, empty ones with count 0, and each row repeats the
    mean and median of all non-null values.
    """
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    rng = vals.agg(F.min("v").alias("_min"), F.max("v").alias("_max"), F.avg("v").alias("mean"))
    med = exact_quantiles(vals, [], "v", [0.5], ["median"])
    w = (F.col("_max") - F.col("_min")) / F.lit(bins)
    idx = F.when(w > 0, F.least(F.floor((F.col("v") - F.col("_min")) / w) + 1, F.lit(bins))) \
        .otherwise(F.lit(1))
    counts = (with_scalars(vals, rng.select("_min", "_max"))
              .groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    frame = (with_scalars(rng, med).select(
        "_min", "_max", "mean", "median", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))
    return (frame.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"),
                    (F.col("_min") + (F.col("bin") - 1) * w).alias("lower"),
                    (F.col("_min") + F.col("bin") * w).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "median"))


def ordered_counts(df: DataFrame, orders: dict[str, Sequence[str]]) -> DataFrame:
    """Counts of listed values in their listed order; absent ones get null.

    Values not listed, and nulls, give no row.
    """
    spark = df.sparkSession
    listed = spark.createDataFrame(
        [(c, i + 1, v) for c, vals in orders.items() for i, v in enumerate(vals)],
        "column_name string, position int, value string")
    counts = (stack_strings(df, list(orders)).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    return (listed.join(counts, ["column_name", "value"], "left")
            .select("column_name", "position", "value", "count"))


def class_balance(df: DataFrame, label: str = "real", classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Count and share per class, and the positive-to-negative ratio."""
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count_if(F.col(label) == F.lit(c)).alias(f"n{c}") for c in classes])
    ratio = F.when((F.col(f"n{classes[0]}") > 0) & (F.col(f"n{classes[-1]}") > 0),
                   F.col(f"n{classes[-1]}") / F.col(f"n{classes[0]}"))
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(c).cast("tinyint").alias(label), F.col(f"n{c}").alias("n"),
        F.try_divide(F.col(f"n{c}"), F.col("_total")).cast("double").alias("share"),
        ratio.alias("ratio")) for c in classes])))
