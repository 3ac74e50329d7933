"""Exact quantiles that stay distributed on high-cardinality columns.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here a ``percentile_approx`` sketch only proposes where to
cut a group: closely below and above each wanted rank.  The rows of every part
are then counted exactly, which tells the part that holds the rank, and only
the distinct values of that part are ranked.  A poor sketch makes the part
wider, never the result wrong, and groups of all sizes take this one path.  The
result equals linear interpolation between order statistics (NumPy's default,
and pandas' ``quantile``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sketch accuracy; the rank error of ``percentile_approx`` is below n / accuracy.
SKETCH_ACCURACY = 100_000
#: Distance in probability between a wanted rank and the cuts around it: four times the sketch's rank error.
_MARGIN = 4.0 / SKETCH_ACCURACY


def to_long(df: DataFrame, cols: Sequence[str], name: str = "column_name",
            value: str = "value") -> DataFrame:
    """Stack numeric columns into (column_name, value) rows, nulls dropped."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
        for c in cols])).alias("kv")).select("kv.*")
    return stacked.where(F.col(value).isNotNull() & ~F.isnan(value))


def exact_quantiles(long_df: DataFrame, group_cols: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str] | None = None,
                    with_count: str | None = None) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group, exactly.

    ``long_df`` holds non-null values.  Returns one row per group with one
    column per probability (``names``), plus the count when ``with_count``.
    """
    group_cols = list(group_cols)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    if not group_cols:
        out = exact_quantiles(long_df.withColumn("_all", F.lit(0)), ["_all"], value,
                              probs, names, with_count)
        return out.drop("_all")
    cuts = [min(1.0, max(0.0, p + side)) for p in probs for side in (-_MARGIN, _MARGIN)]
    sketch = long_df.groupBy(*group_cols).agg(
        F.count(value).alias("_n"), F.percentile_approx(value, cuts, SKETCH_ACCURACY).alias("_cuts"))
    # Even parts lie between two cuts; odd ones hold the rows equal to a cut, so a frequent value is a part of its own.
    # The sketch has one row per group, bounded by the query, not by the data.
    tagged = long_df.join(F.broadcast(sketch), on=group_cols).select(*group_cols, value, (
        F.size(F.filter("_cuts", lambda c: c < F.col(value))) + F.size(F.filter("_cuts", lambda c: c <= F.col(value))))
        .alias("_part"))
    up_to = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = (tagged.groupBy(*group_cols, "_part").agg(F.count(F.lit(1)).alias("_size"))
             .withColumn("_before", F.sum("_size").over(up_to) - F.col("_size")))
    # Wanted 0-based ranks of each probability: floor and ceil of (n - 1) p.
    position = [(F.col("_n") - 1) * F.lit(p) for p in probs]
    wanted = (sketch.select(*group_cols, F.inline(F.array(*[
        F.struct(F.lit(i).alias("t"), rank(at).alias("_rank"), (at - F.floor(at)).alias("_share"))
        for i, at in enumerate(position) for rank in (F.floor, F.ceil)])))
        .join(parts, on=group_cols)
        .where((F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_size")))
        .select(*group_cols, "_part", "_before", "t", "_rank", "_share"))
    within = Window.partitionBy(*group_cols, "_part").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (tagged.join(F.broadcast(wanted.select(*group_cols, "_part").distinct()), on=[*group_cols, "_part"])
              .groupBy(*group_cols, "_part", value).agg(F.count(F.lit(1)).alias("_count"))
              .withColumn("_end", F.sum("_count").over(within)))
    inside = F.col("_rank") - F.col("_before")
    picked = (ranked.join(F.broadcast(wanted), on=[*group_cols, "_part"])
              .where((inside < F.col("_end")) & (inside >= F.col("_end") - F.col("_count")))
              .groupBy(*group_cols, "t").agg(
                  (F.min(value) + (F.max(value) - F.min(value)) * F.first("_share")).alias("_q")))
    wide = picked.groupBy(*group_cols).pivot("t", list(range(len(probs)))).agg(F.first("_q"))
    for i, n in enumerate(names):
        wide = wide.withColumnRenamed(str(i), n)
    if with_count:
        wide = wide.join(sketch.select(*group_cols, F.col("_n").alias(with_count)), on=group_cols)
    return wide


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles of several numeric columns, one row per column."""
    return exact_quantiles(to_long(df, cols), ["column_name"], "value", probs, names)


def weighted_median(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Median of ``value`` per group (mean of the two middle values)."""
    return exact_quantiles(df.where(F.col(value).isNotNull()), group_cols, value,
                           [0.5], ["median"])
