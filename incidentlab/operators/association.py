"""Association between report fields and with the target.

Group rates, zero-filled cross tabulations, the chi-square test with
Cramér's V, row and column mixes, and the Spearman rank correlation matrix.
Group keys that are null are dropped from the groups (as pandas' groupby
and crosstab do) while totals keep every row.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlab.functions.distributions import chi2_sf
from incidentlab.functions.frames import checkpointed, with_scalars
from incidentlab.functions.ranking import average_rank


def rate_by_group(df: DataFrame, by: str, label: str = "real", rank_by: str = "n",
                  order: Sequence[str] | None = None, min_n: int = 0) -> DataFrame:
    """Per non-null value of ``by``: n, positives, % positive, % of volume, global rate.

    Percentages round half to even (1 decimal for rates, 2 for volume).  The
    null group gets no row but counts in both totals.  ``rank_by`` is
    ``"n"`` (largest first), ``"pct_real"`` (least reliable first, on the
    unrounded rate) or ``"order"`` (the given ``order``, unlisted values after
    it by value).
    """
    grouped = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"),
                                 F.sum(F.col(label).cast("long")).alias("real"))
    totals = grouped.agg(F.sum("n").alias("_total"), F.sum("real").alias("_real"))
    rows = with_scalars(grouped, totals).where(F.col(by).isNotNull() & (F.col("n") >= min_n))
    rate = F.col("real") / F.col("n")
    if rank_by == "n":
        w = Window.orderBy(F.desc("n"), F.col(by))
    elif rank_by == "pct_real":
        w = Window.orderBy(rate, F.col(by))
    elif rank_by == "order":
        listed = F.array(*[F.lit(v) for v in (order or ())])
        pos = F.array_position(listed, F.col(by))
        w = Window.orderBy(F.when(pos > 0, pos).otherwise(F.lit(len(order or ()) + 1)), F.col(by))
    else:
        raise ValueError(f"unknown rank_by {rank_by!r}")
    # One row per distinct group value: a window over the grouped table only.
    return rows.select(
        by, F.row_number().over(w).cast("int").alias("rank"), "n", F.col("real").cast("bigint"),
        F.bround(F.lit(100.0) * F.col("real") / F.col("n"), 1).alias("pct_real"),
        F.bround(F.lit(100.0) * F.col("n") / F.col("_total"), 2).alias("pct_volume"),
        F.bround(F.lit(100.0) * F.col("_real") / F.col("_total"), 1).alias("global_pct_real"))


def contingency(df: DataFrame, row: str, col: str) -> DataFrame:
    """Zero-filled counts of ``row`` x ``col`` after dropping rows with a null in either.

    The column margin (distinct values of ``col``) is one array, bounded by
    the category domain; each row value expands it, and the observed counts
    are left-joined on.
    """
    kept = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    cells = kept.groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    row_vals = cells.select(row).distinct()
    col_vals = cells.agg(F.array_sort(F.collect_set(col)).alias("_cols"))
    grid = with_scalars(row_vals, col_vals).select(row, F.explode("_cols").alias(col))
    return (grid.join(cells, [row, col], "left")
            .select(row, col, F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def chi_square_cramers_v(df: DataFrame, row: str, col: str) -> DataFrame:
    """Pearson chi-square test of independence and Cramér's V.

    Empty cells contribute their expected count.  With one degree of
    freedom Yates' continuity correction reduces each |observed - expected|
    by 0.5 (not below 0).  The p-value is the chi-square upper tail.
    """
    cells = contingency(df, row, col)
    wr = Window.partitionBy(row)
    wc = Window.partitionBy(col)
    margins = (cells.withColumn("_r", F.sum("n").over(wr))
               .withColumn("_c", F.sum("n").over(wc)))
    shape = cells.agg(F.count_distinct(row).alias("_nr"), F.count_distinct(col).alias("_nc"),
                      F.sum("n").alias("_ntot"))
    scored = with_scalars(margins, shape).withColumn(
        "_e", F.col("_r") * F.col("_c") / F.col("_ntot"))
    dof = (F.col("_nr") - 1) * (F.col("_nc") - 1)
    diff = F.abs(F.col("n") - F.col("_e"))
    diff = F.when(dof == 1, F.greatest(diff - F.lit(0.5), F.lit(0.0))).otherwise(diff)
    agg = scored.groupBy("_nr", "_nc", "_ntot").agg(F.sum(diff * diff / F.col("_e")).alias("chi2"))
    dofc = ((F.col("_nr") - 1) * (F.col("_nc") - 1)).cast("bigint")
    k = F.least("_nr", "_nc")
    return agg.select(
        F.col("_ntot").cast("bigint").alias("n"), "chi2", dofc.alias("dof"),
        chi2_sf(F.col("chi2"), dofc.cast("double")).alias("p_value"),
        F.when(k > 1, F.sqrt(F.col("chi2") / F.col("_ntot") / (k - 1))).alias("cramers_v"))


def category_mix(df: DataFrame, row: str, col: str, top: int = 5) -> DataFrame:
    """Row percentages over all columns, for the ``top`` columns after the dominant one.

    The dominant column value (largest total, ties by value) is hidden; the
    kept ones have the largest summed row percentage (ties by value).
    Percentages are not renormalised; rows rank by volume, then name.
    """
    cells = contingency(df, row, col)
    with_pct = (cells.withColumn("_rn", F.sum("n").over(Window.partitionBy(row)))
                .withColumn("pct", F.lit(100.0) * F.col("n") / F.col("_rn")))
    col_stats = with_pct.groupBy(col).agg(F.sum("n").alias("_tot"), F.sum("pct").alias("_sp"))
    # Windows below run over one row per distinct column value (bounded domain).
    dom = col_stats.withColumn("_d", F.row_number().over(Window.orderBy(F.desc("_tot"), F.col(col))))
    kept = (dom.where(F.col("_d") > 1)
            .withColumn("_k", F.row_number().over(Window.orderBy(F.desc("_sp"), F.col(col))))
            .where(F.col("_k") <= top).select(col))
    rows = (with_pct.select(row, "_rn").distinct()
            .withColumn("borough_rank", F.row_number().over(
                Window.orderBy(F.desc("_rn"), F.col(row))).cast("int")))
    return (with_pct.join(F.broadcast(kept), col, "left_semi")
            .join(rows.select(row, "borough_rank"), row)
            .select(row, col, "borough_rank", "pct"))


def row_profile(df: DataFrame, row: str, col: str, order: Sequence[str],
                min_n: int = 100) -> DataFrame:
    """Percentage of each row value's records in each listed column value.

    Rows with a null in either column are dropped; row values need at least
    ``min_n`` remaining records; unlisted column values count in n only.
    """
    kept = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    cells = kept.groupBy(row, col).agg(F.count(F.lit(1)).alias("_c"))
    totals = cells.groupBy(row).agg(F.sum("_c").alias("_n")).where(F.col("_n") >= min_n)
    listed = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(v).alias(col))
                       for i, v in enumerate(order)])
    grid = totals.select(row, "_n", F.inline(listed))
    return (grid.join(cells, [row, col], "left")
            .select(row, F.col("position").cast("int"), col,
                    (F.lit(100.0) * F.coalesce("_c", F.lit(0)) / F.col("_n")).alias("pct")))


def spearman_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Spearman rank correlation for every ordered pair of ``cols``.

    Each pair drops rows with a null in either column, then ranks (ties take
    their average rank) and correlates the ranks.  Pairs that drop the same
    rows share one ranking, so null-free columns are ranked once.  A
    constant column, or fewer than two rows, gives null.
    """
    cols = list(cols)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    nullable = {c for c in cols if nulls[c] > 0}
    # Group the unordered pairs (diagonal included) by the rows they keep.
    by_subset: dict[tuple[str, ...], list[tuple[str, str]]] = {}
    for a, b in list(combinations(cols, 2)) + [(c, c) for c in cols]:
        key = tuple(sorted({a, b} & nullable))
        by_subset.setdefault(key, []).append((a, b))
    results = []
    for subset, pairs in by_subset.items():
        needed = sorted({c for p in pairs for c in p}, key=cols.index)
        base = df.select(*[F.col(c).cast("double").alias(c) for c in needed])
        for c in subset:
            base = base.where(F.col(c).isNotNull())
        # All needed columns are ranked in one pass (grouped by column) and the
        # small rank table is stored once; each column then looks its ranks up.
        long = base.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in needed]))
            .alias("kv")).select("kv.*")
        ranks = checkpointed(average_rank(long, "value", ["column_name"]))
        rows = base
        for c in needed:
            lookup = ranks.where(F.col("column_name") == c).select(
                F.col("value").alias(c), F.col("rank").alias(f"_r_{c}"))
            rows = rows.join(lookup, c)
        aggs = []
        for i, (a, b) in enumerate(pairs):
            ra, rb = F.col(f"_r_{a}"), F.col(f"_r_{b}")
            if a == b:
                aggs.append(F.when(F.var_pop(ra) > 0, F.lit(1.0)).alias(f"p{i}"))
            else:
                aggs.append(F.try_divide(F.covar_pop(ra, rb),
                                         F.stddev_pop(ra) * F.stddev_pop(rb)).alias(f"p{i}"))
        agg = rows.agg(*aggs, F.count(F.lit(1)).alias("_n"))
        structs = []
        for i, (a, b) in enumerate(pairs):
            rho = F.when(F.col("_n") >= 2, F.col(f"p{i}"))
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), rho.alias("rho")))
            if a != b:
                structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"),
                                        rho.alias("rho")))
        results.append(agg.select(F.inline(F.array(*structs))))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("col_a", "col_b", F.col("rho").cast("double"))
