"""Evaluation of scored tables (label, prediction, score).

Every metric is an aggregation over the scored table, so a scored table of
any size reduces to a handful of counts before anything reaches the
driver.  ROC points and AUC use running sums over the distinct scores,
computed with the bucketed running-total helper instead of a global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlab.functions.frames import with_scalars
from incidentlab.functions.ranking import running_total


def _counts(scored: DataFrame, label: str, pred: str, group_cols: Sequence[str] = ()) -> DataFrame:
    y, p = F.col(label), F.col(pred)
    return scored.groupBy(*group_cols).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def confusion_matrix(scored: DataFrame, label: str = "real", pred: str = "prediction") -> DataFrame:
    """Four rows (actual, predicted, n), zero-filled."""
    c = _counts(scored, label, pred)
    return c.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(k).alias("n"))
        for a, b, k in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])))


def _safe(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))


def _per_class(c: DataFrame) -> DataFrame:
    """Precision, recall, F1, support of both classes as columns p0, r0, ... ."""
    t = (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"))
    return (c.withColumn("_total", t)
            .withColumn("p1", _safe(F.col("tp"), F.col("tp") + F.col("fp")))
            .withColumn("r1", _safe(F.col("tp"), F.col("tp") + F.col("fn")))
            .withColumn("p0", _safe(F.col("tn"), F.col("tn") + F.col("fn")))
            .withColumn("r0", _safe(F.col("tn"), F.col("tn") + F.col("fp")))
            .withColumn("f1_1", _f1(F.col("p1"), F.col("r1")))
            .withColumn("f1_0", _f1(F.col("p0"), F.col("r0")))
            .withColumn("s1", F.col("tp") + F.col("fn"))
            .withColumn("s0", F.col("tn") + F.col("fp")))


def classification_report(scored: DataFrame, label: str = "real",
                          pred: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class; 0/0 gives 0."""
    pc = _per_class(_counts(scored, label, pred))
    return pc.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("class"), F.col(f"p{k}").alias("precision"),
                 F.col(f"r{k}").alias("recall"), F.col(f"f1_{k}").alias("f1"),
                 F.col(f"s{k}").alias("support")) for k in (0, 1)])))


def metrics_columns() -> list[Column]:
    w0 = _safe(F.col("s0"), F.col("_total"))
    w1 = _safe(F.col("s1"), F.col("_total"))
    return [
        _safe(F.col("tp") + F.col("tn"), F.col("_total")).alias("accuracy"),
        ((F.col("p0") + F.col("p1")) / 2).alias("macro_precision"),
        ((F.col("r0") + F.col("r1")) / 2).alias("macro_recall"),
        ((F.col("f1_0") + F.col("f1_1")) / 2).alias("macro_f1"),
        (w0 * F.col("p0") + w1 * F.col("p1")).alias("weighted_precision"),
        (w0 * F.col("r0") + w1 * F.col("r1")).alias("weighted_recall"),
        (w0 * F.col("f1_0") + w1 * F.col("f1_1")).alias("weighted_f1"),
    ]


def classification_metrics(scored: DataFrame, label: str = "real", pred: str = "prediction",
                           group_cols: Sequence[str] = ()) -> DataFrame:
    """Accuracy and macro / support-weighted precision, recall and F1."""
    pc = _per_class(_counts(scored, label, pred, group_cols))
    return pc.select(*group_cols, *metrics_columns())


def _score_counts(scored: DataFrame, label: str, score: str, group_cols: Sequence[str]) -> DataFrame:
    return scored.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))


def roc_curve(scored: DataFrame, label: str = "real", score: str = "score") -> DataFrame:
    """One point per distinct score threshold, descending, after a (0, 0) start.

    Point k counts rows with score >= the k-th threshold as positive.
    """
    sc = (_score_counts(scored, label, score, []).withColumn("_neg_score", -F.col(score))
          .withColumn("_one", F.lit(1)))
    cum = running_total(sc, "_neg_score", ["_pos", "_neg", "_one"], out=["_tp", "_fp", "position"])
    totals = sc.agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    pts = with_scalars(cum, totals).select(
        F.col("position").cast("int"), F.col(score).cast("double").alias("threshold"),
        F.when(F.col("_N") > 0, F.col("_fp") / F.col("_N")).alias("fpr"),
        F.when(F.col("_P") > 0, F.col("_tp") / F.col("_P")).alias("tpr"))
    start = totals.select(F.lit(0).alias("position"), F.lit(None).cast("double").alias("threshold"),
                          F.when(F.col("_N") > 0, F.lit(0.0)).alias("fpr"),
                          F.when(F.col("_P") > 0, F.lit(0.0)).alias("tpr"))
    return start.unionByName(pts)


def roc_auc(scored: DataFrame, label: str = "real", score: str = "score",
            group_cols: Sequence[str] = ()) -> DataFrame:
    """Probability that a positive outscores a negative, ties counting half.

    Equal to the trapezoid area under the ROC curve.  Null when a class is
    absent; a constant score gives 0.5.
    """
    g = list(group_cols)
    sc = _score_counts(scored, label, score, g)
    cum = running_total(sc, score, "_neg", g, out="_neg_upto")
    agg = cum.groupBy(*g).agg(
        F.sum(F.col("_pos") * (F.col("_neg_upto") - F.col("_neg"))
              + F.lit(0.5) * F.col("_pos") * F.col("_neg")).alias("_u"),
        F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    return agg.select(*g, F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                                 F.col("_u") / (F.col("_P").cast("double") * F.col("_N")))
                      .alias("auc"))


def compare_models(scored_by_model: dict[str, DataFrame], label: str = "real",
                   pred: str = "prediction", score: str = "score") -> DataFrame:
    """One row per model: accuracy, macro F1, weighted F1, AUC, ranked by macro F1."""
    stacked = None
    for name, df in scored_by_model.items():
        part = df.select(F.lit(name).alias("model"), F.col(label), F.col(pred),
                         F.col(score).cast("double").alias(score))
        stacked = part if stacked is None else stacked.unionByName(part)
    m = classification_metrics(stacked, label, pred, ["model"])
    a = roc_auc(stacked, label, score, ["model"])
    w = Window.orderBy(F.desc("macro_f1"), "model")  # one row per model
    return (m.join(a, "model")
            .select("model", F.row_number().over(w).cast("int").alias("rank"),
                    "accuracy", "macro_f1", "weighted_f1", "auc"))


def error_rate_by_group(scored: DataFrame, by: str, label: str = "real",
                        pred: str = "prediction", min_n: int = 100) -> DataFrame:
    """n and error % per non-null group with at least ``min_n`` rows, worst first."""
    err = (F.col(label) != F.col(pred)).cast("int")
    g = (scored.where(F.col(by).isNotNull()).groupBy(by)
         .agg(F.count(F.lit(1)).alias("n"), (F.lit(100.0) * F.sum(err) / F.count(F.lit(1))).alias("_e"))
         .where(F.col("n") >= min_n))
    w = Window.orderBy(F.desc("_e"), by)  # one row per group
    return g.select(by, "n", F.bround("_e", 1).alias("error_pct"),
                    F.row_number().over(w).cast("int").alias("rank"))


def false_negatives_by_group(scored: DataFrame, by: str, label: str = "real",
                             pred: str = "prediction", top: int = 6) -> DataFrame:
    """Total false negatives and the ``top`` groups with the most (null group last)."""
    fn = (F.col(label) == 1) & (F.col(pred) == 0)
    g = scored.groupBy(by).agg(F.count_if(fn).alias("fn"))
    total = g.agg(F.sum("fn").alias("total_fn"))
    w = Window.orderBy(F.desc("fn"), F.asc_nulls_last(by))  # one row per group
    return (with_scalars(g, total).withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select(by, F.col("fn").cast("bigint"), "rank", F.col("total_fn").cast("bigint")))


def permutation_importance(transform, rows: DataFrame, cols: Sequence[str], id_cols: Sequence[str],
                           label: str = "real", pred: str = "prediction", repeats: int = 5,
                           seed: int = 42) -> DataFrame:
    """Mean and population std of the macro-F1 drop when one column is permuted.

    ``transform`` scores a DataFrame (adds ``pred``).  For each column and
    repeat, the row at position i in identity order takes the column value of
    the row at position i in a keyed hash order: a uniform permutation of that
    column among ``rows``.  All (column, repeat) variants are scored in one
    plan and reduced by one grouped aggregation.  ``rows`` is the evaluation
    sample, whose size the caller bounds.
    """

    types = {f.name: f.dataType for f in rows.schema.fields}
    variants = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("repeat"))
                         for c in cols for r in range(1, repeats + 1)])
    exploded = rows.select("*", F.inline(variants))
    value_of = F.coalesce(*[F.when(F.col("column_name") == c, F.col(c).cast("string"))
                            for c in cols]) if cols else F.lit(None)
    perm_key = F.xxhash64(F.lit(f"perm:{seed}"), F.col("column_name"), F.col("repeat"),
                          *[F.col(c) for c in id_cols])
    part = Window.partitionBy("column_name", "repeat")
    base = (exploded.withColumn("_pos", F.row_number().over(part.orderBy(*id_cols))))
    donors = (exploded.select("column_name", "repeat", value_of.alias("_donor"), perm_key.alias("_pk"),
                              *id_cols)
              .withColumn("_pos", F.row_number().over(part.orderBy("_pk", *id_cols)))
              .select("column_name", "repeat", "_pos", "_donor"))
    permuted = base.join(donors, ["column_name", "repeat", "_pos"])
    for c in cols:
        permuted = permuted.withColumn(
            c, F.when(F.col("column_name") == c, F.col("_donor").cast(types[c])).otherwise(F.col(c)))
    scored = transform(permuted.drop("_donor", "_pos"))
    f1 = classification_metrics(scored, label, pred, ["column_name", "repeat"]).select(
        "column_name", "repeat", "macro_f1")
    base_f1 = classification_metrics(transform(rows), label, pred).select(
        F.col("macro_f1").alias("_base"))
    drops = with_scalars(f1, base_f1).withColumn("_drop", F.col("_base") - F.col("macro_f1"))
    agg = drops.groupBy("column_name").agg(F.avg("_drop").alias("mean_drop"),
                                           F.stddev_pop("_drop").alias("std_drop"))
    w = Window.orderBy(F.desc("mean_drop"), "column_name")  # one row per column
    return agg.select("column_name", "mean_drop", "std_drop",
                      F.row_number().over(w).cast("int").alias("rank"))
