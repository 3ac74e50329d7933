"""Global running totals and ranks without a single-task window.

A window ordered over a whole table (``Window.orderBy`` with no partition)
runs in one task.  Here values are first cut into order-preserving buckets
whose bounds come from a ``percentile_approx`` sketch, the per-bucket
totals (a table of a few dozen rows per group) give each bucket its offset,
and the running total is finished by a window inside each bucket.  Callers
collapse repeated values first, so one hot value is one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def order_bucket(value: Column, bounds: Column) -> Column:
    """Index of the bucket of ``value`` among ascending ``bounds``."""
    return F.size(F.filter(bounds, lambda b: b < value))


def running_total(df: DataFrame, order_col: str, weight_col: str | Sequence[str],
                  group_cols: Sequence[str] = (), out: str | Sequence[str] = "cum",
                  buckets: int = DEFAULT_BUCKETS, tiebreak: Sequence[str] = (),
                  bucket_expr: Column | None = None) -> DataFrame:
    """Add ``out`` = total ``weight_col`` of rows with order value <= this one.

    Without ``tiebreak`` ties share one total (a range frame); with it the
    order is (order_col, *tiebreak) and totals run row by row.
    ``order_col`` must be numeric and not null; groups in ``group_cols`` are
    ranked independently.  ``bucket_expr``, when given, must be monotone in
    the order (for example the top bits of a uniform hash) and replaces the
    sketch.  The per-group bucket tables are bounded by groups x buckets.
    """
    g = list(group_cols)
    if not g:
        out_df = running_total(df.withColumn("_all", F.lit(0)), order_col, weight_col,
                               ["_all"], out, buckets, tiebreak, bucket_expr)
        return out_df.drop("_all")
    if bucket_expr is not None:
        tagged = df.withColumn("_bucket", bucket_expr)
    else:
        probs = [i / buckets for i in range(1, buckets)]
        sketch = df.groupBy(*g).agg(
            F.percentile_approx(F.col(order_col).cast("double"), probs, 10_000).alias("_bounds"))
        # One row of bucket bounds per group: bounded by the groups, not the rows.
        tagged = df.join(F.broadcast(sketch), on=g)
        tagged = tagged.withColumn(
            "_bucket", order_bucket(F.col(order_col).cast("double"), F.col("_bounds"))).drop("_bounds")
    weights = [weight_col] if isinstance(weight_col, str) else list(weight_col)
    outs = [out] if isinstance(out, str) else list(out)
    totals = tagged.groupBy(*g, "_bucket").agg(
        *[F.sum(wc).alias(f"_bt{i}") for i, wc in enumerate(weights)])
    wt = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding,
                                                                Window.currentRow)
    offsets = totals.select(*g, "_bucket", *[
        (F.sum(f"_bt{i}").over(wt) - F.col(f"_bt{i}")).alias(f"_off{i}") for i in range(len(weights))])
    if tiebreak:
        w = (Window.partitionBy(*g, "_bucket").orderBy(order_col, *tiebreak)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    else:
        w = (Window.partitionBy(*g, "_bucket").orderBy(order_col)
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    # Offsets: one row per group and bucket; AQE broadcasts it when small.
    joined = tagged.join(offsets, on=g + ["_bucket"])
    return joined.select(*tagged.columns, *[
        (F.col(f"_off{i}") + F.sum(wc).over(w)).alias(o)
        for i, (wc, o) in enumerate(zip(weights, outs))]).drop("_bucket")


def average_rank(df: DataFrame, value_col: str, group_cols: Sequence[str] = (),
                 out: str = "rank") -> DataFrame:
    """1-based average rank of each distinct value (ties share the mean rank).

    Input rows are values (repeats allowed); output is one row per group and
    distinct value with its count ``_n`` and average rank ``out``.
    """
    g = list(group_cols)
    distinct = df.groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_n"))
    cum = running_total(distinct, value_col, "_n", g, out="_cum")
    return cum.withColumn(out, F.col("_cum") - F.col("_n") + (F.col("_n") + 1) / 2.0).drop("_cum")
