"""Feature preparation fitted on training rows, as stock Spark ML stages.

Statistics (modes, medians, means, deviations, vocabularies) are fitted on
the training rows only.  Fitted imputation and scaling are stored as
``SQLTransformer`` statements with the fitted values as escaped literals,
so a saved ``PipelineModel`` reloads without any custom class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlab.functions.frames import with_scalars
from incidentlab.functions.quantiles import exact_quantiles, to_long
from incidentlab.operators.profile import stack_strings

#: Stand-in category for a missing value where null is its own category.
NULL_CATEGORY = "__null__"


def sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(value))


def fit_modes(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent non-null value per column (ties to the smallest), or null."""
    long = stack_strings(train, cols).where(F.col("value").isNotNull())
    modes = long.groupBy("column_name").agg(F.mode("value", deterministic=True).alias("fill_value"))
    names = train.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(modes, "column_name", "left")


def fit_medians(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact median of the non-null values per column, or null."""
    med = exact_quantiles(to_long(train, cols), ["column_name"], "value", [0.5], ["fill_value"])
    names = train.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(med, "column_name", "left")


def fit_scaling(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean and population deviation per column; a zero deviation scales by 1."""
    long = to_long(train, cols)
    st = long.groupBy("column_name").agg(F.avg("value").alias("mean"),
                                         F.stddev_pop("value").alias("_sd"))
    names = train.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(st, "column_name", "left").select(
        "column_name", "mean",
        F.when(F.col("_sd").isNull() | (F.col("_sd") == 0), F.lit(1.0)).otherwise(F.col("_sd")).alias("scale"))


def fit_vocabulary(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, category, slot): seen non-null values in code-point order."""
    long = stack_strings(train, cols).where(F.col("value").isNotNull()).distinct()
    w = F.row_number().over(Window.partitionBy("column_name").orderBy("value"))
    return long.select("column_name", F.col("value").alias("category"), (w - 1).cast("int").alias("slot"))


def balanced_weights(train: DataFrame, label: str = "real") -> DataFrame:
    """Per present class: n and N / (classes * n)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    tot = counts.agg(F.sum("n").alias("_N"), F.count(F.lit(1)).alias("_k"))
    return (with_scalars(counts, tot)
            .select(F.col(label), F.col("n").cast("bigint"),
                    (F.col("_N") / (F.col("_k") * F.col("n"))).alias("weight")))


def imputer_stage(fills: dict, suffix: str = "_f") -> SQLTransformer:
    """Replace nulls by fitted values; outputs ``<col><suffix>`` columns."""
    exprs = ", ".join(f"coalesce(`{c}`, {sql_literal(v)}) AS `{c}{suffix}`" for c, v in fills.items())
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def scaler_stage(scaling: dict, suffix: str = "_z") -> SQLTransformer:
    """(x - mean) / scale with fitted values; outputs ``<col><suffix>`` columns."""
    exprs = ", ".join(
        f"(CAST(`{c}` AS DOUBLE) - {sql_literal(m)}) / {sql_literal(s)} AS `{c}{suffix}`"
        for c, (m, s) in scaling.items())
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def one_hot_stages(cols: Sequence[str], out_suffix: str = "_oh") -> list:
    """One slot per training category in code-point order; unseen or null -> zeros."""
    idx = StringIndexer(inputCols=list(cols), outputCols=[f"{c}_idx" for c in cols],
                        stringOrderType="alphabetAsc", handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}{out_suffix}" for c in cols],
                        dropLast=True)
    return [idx, ohe]


def collect_fills(df: DataFrame) -> dict:
    """Fitted values as a small dict (one row per column reaches the driver)."""
    return {r["column_name"]: r["fill_value"] for r in df.collect()}


def forest_preprocessing(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str],
                         extra_numeric: Sequence[str] = ()) -> list:
    """Stages: mode imputation, one-hot (categoricals first), then raw numerics.

    ``extra_numeric`` columns are median-imputed (they may hold nulls).
    """
    modes = collect_fills(fit_modes(train, categorical))
    stages = [imputer_stage(modes)]
    num_cols = list(numeric)
    if extra_numeric:
        medians = collect_fills(fit_medians(train, extra_numeric))
        stages.append(imputer_stage(medians, suffix="_m"))
        num_cols += [f"{c}_m" for c in extra_numeric]
    stages += one_hot_stages([f"{c}_f" for c in categorical])
    stages.append(VectorAssembler(inputCols=[f"{c}_f_oh" for c in categorical] + num_cols,
                                  outputCol="features", handleInvalid="keep"))
    return stages


def mlp_preprocessing(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> list:
    """Stages: scaled numerics first, then one-hot categories with null as a category."""
    sc = {r["column_name"]: (r["mean"], r["scale"]) for r in fit_scaling(train, numeric).collect()}
    nulls = {c: NULL_CATEGORY for c in categorical}
    stages = [scaler_stage(sc), imputer_stage(nulls)]
    stages += one_hot_stages([f"{c}_f" for c in categorical])
    stages.append(VectorAssembler(inputCols=[f"{c}_z" for c in numeric] + [f"{c}_f_oh" for c in categorical],
                                  outputCol="features", handleInvalid="keep"))
    return stages


def encode(train: DataFrame, rows: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """Forest feature vector of ``rows`` with statistics fitted on ``train``."""
    model = Pipeline(stages=forest_preprocessing(train, categorical, numeric)).fit(train)
    return model.transform(rows)
