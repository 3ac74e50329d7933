"""Feature fitting, model training, tuning, evaluation, persistence and scoring.

Two holdouts are used: the deterministic one (reports whose id ends in 0 or
5, see :func:`incidentlab.plans.common.is_test_folio`) for the model
comparison queries, and an exact stratified 80/20 split by a keyed row hash
for the end-to-end training job.  The trained classifier is saved below the
session's working folder, keyed by the input table, and reloaded by the
scoring jobs without retraining.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.functions.frames import checkpointed
from incidentlab.ml import features as fe
from incidentlab.ml import models as ml
from incidentlab.ml.forest import ForestModel
from incidentlab.ml.group_rate import fit_majority
from incidentlab.operators import evaluation as ev
from incidentlab.operators import sampling as smp
from incidentlab.operators.cleaning import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from incidentlab.plans.common import REPORTS, REQUESTS, cleaned_reports, is_test_folio
from incidentlab.session import work_dir
from incidentlab.sources import storage
from incidentlab.sources.reports import ROW_ID_COLS, scan_requests, table_path

#: Forest settings of the analysis: 300 trees, unlimited depth, leaf 1, seed 42.
FOREST = ml.ForestSettings()
#: The tuning grid: maximum depth (None = unlimited) x minimum leaf size.
GRID = ((None, 1), (None, 20), (20, 1), (20, 20))
TUNING_ROWS = 80_000


def stored_forest(spark: SparkSession, tables_dir: str, split: str, train: DataFrame,
                  settings: ml.ForestSettings, extra_numeric=(), allow_leakage: bool = False) -> ForestModel:
    """Fit a forest once per input, split and settings; later calls reload it.

    Fitted models live below the session's working folder, keyed by the
    input table's fingerprint, so re-running a query (or another query on
    the same split) reuses the trees instead of regrowing them.
    """
    path = work_dir(spark, "models", "fitted", _tag(spark, tables_dir), split,
                    ml.settings_tag(settings, extra_numeric))
    if ml.model_exists(spark, path):
        return ForestModel.load(spark, path)
    model = ml.fit_forest(train, settings, extra_numeric, allow_leakage)
    model.save(path)
    return model


def _fit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_reports(spark, tables_dir).where(~is_test_folio())


def _holdout(spark: SparkSession, tables_dir: str, with_row_id: bool = False):
    cleaned = cleaned_reports(spark, tables_dir, with_row_id)
    return cleaned.where(~is_test_folio()), cleaned.where(is_test_folio())


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training mode of each categorical feature (fill value for nulls)."""
    return fe.fit_modes(_fit_rows(spark, tables_dir), CATEGORICAL_FEATURES)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training median of each numeric feature and of minutes to close."""
    return fe.fit_medians(_fit_rows(spark, tables_dir), NUMERIC_FEATURES + ("tiempo_cierre_min",))


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot vocabulary of each categorical feature on training rows."""
    return fe.fit_vocabulary(_fit_rows(spark, tables_dir), CATEGORICAL_FEATURES)


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training mean and population deviation of each numeric feature."""
    return fe.fit_scaling(_fit_rows(spark, tables_dir), NUMERIC_FEATURES)


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-balanced weights of the training rows."""
    return fe.balanced_weights(_fit_rows(spark, tables_dir)).select(
        F.col("real").cast("tinyint"), "n", "weight")


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest's feature vector of every cleaned report, fitted on training rows."""
    train = _fit_rows(spark, tables_dir)
    rows = cleaned_reports(spark, tables_dir)
    encoded = fe.encode(train, rows, CATEGORICAL_FEATURES, NUMERIC_FEATURES)
    return encoded.select("folio", "real", vector_to_array("features").alias("features"))


def random_forest(spark: SparkSession, tables_dir: str,
                  settings: ml.ForestSettings = FOREST) -> DataFrame:
    """Class-weighted forest on the training rows, measured on the holdout."""
    train, test = _holdout(spark, tables_dir)
    model = stored_forest(spark, tables_dir, "holdout", train, settings)
    return ml.test_metrics(ml.score(model, test)).select(
        F.lit(settings.trees).alias("trees"), "accuracy", "macro_f1", "weighted_f1", "auc")


def mlp(spark: SparkSession, tables_dir: str, settings: ml.MlpSettings = ml.MlpSettings()) -> DataFrame:
    """Two-hidden-layer perceptron with early stopping, measured on the holdout."""
    train, test = _holdout(spark, tables_dir)
    model, passes = ml.fit_mlp(train, settings)
    return ml.test_metrics(ml.score(model, test)).select(
        F.lit(",".join(str(h) for h in settings.hidden)).alias("layers"),
        F.lit(int(passes)).alias("iterations"), "accuracy", "macro_f1", "weighted_f1", "auc")


def _tuning_frame(train: DataFrame, n: int = TUNING_ROWS) -> DataFrame:
    """At most ``n`` training rows in three folds.

    The rows are stored before they are dealt into folds.  Planned in one go, the hashes
    of both steps grow into a plan that fills the driver's memory.
    """
    sub = checkpointed(smp.stratified_subsample(train, "real", ROW_ID_COLS, n))
    return smp.stratified_folds(sub, "real", ROW_ID_COLS, 3)


def grid_search(spark: SparkSession, tables_dir: str, settings: ml.ForestSettings = FOREST,
                output_path: str | None = None) -> DataFrame:
    """Cross-validated macro F1 of the four depth x leaf settings, ranked.

    The best setting is refitted on all training rows and saved.
    """
    train, _ = _holdout(spark, tables_dir, with_row_id=True)
    rows = ml.grid_search(_tuning_frame(train), GRID, settings)
    best = rows[0]
    model = stored_forest(spark, tables_dir, "holdout", train,
                          ml.replace(settings, max_depth=best["max_depth"], min_leaf=best["min_leaf"]))
    model.save(output_path or work_dir(spark, "models", "grid_best", _tag(spark, tables_dir),
                                                 ml.settings_tag(settings)))
    ranking = _ranking_path(spark, tables_dir, settings)
    spark.createDataFrame(
        [(r["max_depth"], r["min_leaf"], float(r["mean"]), float(r["std"]), r["rank"]) for r in rows],
        "max_depth int, min_leaf int, mean_macro_f1 double, std_macro_f1 double, rank int"
    ).coalesce(1).write.mode("overwrite").parquet(ranking)
    return spark.read.parquet(ranking)


def _ranking_path(spark: SparkSession, tables_dir: str, settings: ml.ForestSettings) -> str:
    return work_dir(spark, "models", "grid_ranking", _tag(spark, tables_dir), ml.settings_tag(settings))


def _tag(spark: SparkSession, tables_dir: str) -> str:
    return storage.fingerprint(spark, table_path(tables_dir, REPORTS))


def classifier_path(spark: SparkSession, tables_dir: str, settings: ml.ForestSettings = FOREST) -> str:
    """Where the trained classifier of an input (and forest settings) is kept."""
    return work_dir(spark, "models", "report_classifier", _tag(spark, tables_dir),
                    ml.settings_tag(settings))


def train_report_classifier(spark: SparkSession, tables_dir: str,
                            settings: ml.ForestSettings = FOREST,
                            model_path: str | None = None) -> DataFrame:
    """Split, baseline, tune, refit, evaluate and save the report classifier.

    Exact stratified 80/20 split; the grid is cross-validated on a
    stratified subsample of min(80,000, training rows) in 3 stratified
    folds; the best setting is refitted on all training rows and saved with
    its preprocessing.  The metrics table is written beside the model.
    """
    cleaned = cleaned_reports(spark, tables_dir, with_row_id=True)
    split = smp.stratified_split(cleaned, "real", ROW_ID_COLS, 0.2, 42).cache()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    rows = ml.grid_search(_tuning_frame(train), GRID, settings)
    best = rows[0]
    model = stored_forest(spark, tables_dir, "stratified", train,
                          ml.replace(settings, max_depth=best["max_depth"], min_leaf=best["min_leaf"]))
    path = model_path or classifier_path(spark, tables_dir, settings)
    model.save(path)
    baseline = fit_majority(train).transform(test)
    forest = ml.score(model, test)
    metrics = (ml.test_metrics(baseline).select(F.lit("baseline").alias("model"), "*")
               .unionByName(ml.test_metrics(forest).select(F.lit("forest").alias("model"), "*")))
    metrics.write.mode("overwrite").parquet(path + "_metrics")
    split.unpersist()
    return spark.read.parquet(path + "_metrics")


def load_classifier(spark: SparkSession, tables_dir: str,
                    settings: ml.ForestSettings = FOREST) -> ForestModel:
    """The saved classifier of this input; trained and saved first if absent."""
    path = classifier_path(spark, tables_dir, settings)
    if not ml.model_exists(spark, path):
        train_report_classifier(spark, tables_dir, settings)
    return ForestModel.load(spark, path)


def tuned_settings(spark: SparkSession, tables_dir: str, settings: ml.ForestSettings = FOREST) -> ml.ForestSettings:
    """The best settings that a grid search stored for this input, else depth 20 and leaf 1."""
    path = _ranking_path(spark, tables_dir, settings)
    depth, leaf = 20, 1
    if ml.path_exists(spark, f"{path}/_SUCCESS"):
        depth, leaf = spark.read.parquet(path).where("rank = 1").select("max_depth", "min_leaf").first()
    return ml.replace(settings, max_depth=depth, min_leaf=leaf)


def leakage_experiment(spark: SparkSession, tables_dir: str, settings: ml.ForestSettings | None = None) -> DataFrame:
    """Forest macro F1 without and with minutes to close (median-imputed), on the tuned settings by default."""
    settings = settings or tuned_settings(spark, tables_dir)
    train, test = _holdout(spark, tables_dir)
    base = ml.macro_f1(ml.score(stored_forest(spark, tables_dir, "holdout", train, settings), test))
    leak = ml.macro_f1(ml.score(stored_forest(spark, tables_dir, "holdout", train, settings,
                                              ("tiempo_cierre_min",), allow_leakage=True), test))
    return spark.createDataFrame([(float(base), float(leak), float(leak - base))],
                                 "macro_f1_base double, macro_f1_leak double, jump double")


def compact_model_check(spark: SparkSession, tables_dir: str, settings: ml.ForestSettings = FOREST,
                        tol: float = 0.01, max_mb: float = 95.0) -> DataFrame:
    """Refit with depth 20 and leaf 20; accept if macro F1 holds and the file is small."""
    train, test = _holdout(spark, tables_dir)
    full = stored_forest(spark, tables_dir, "holdout", train, settings)
    compact = stored_forest(spark, tables_dir, "holdout", train, ml.replace(settings, max_depth=20, min_leaf=20))
    f_full = ml.macro_f1(ml.score(full, test))
    f_compact = ml.macro_f1(ml.score(compact, test))
    path = work_dir(spark, "models", "compact", _tag(spark, tables_dir), ml.settings_tag(settings))
    compact.save(path)
    size_mb = ml.stored_size(spark, path) / 1e6
    nodes = compact.node_count
    delta = abs(f_full - f_compact)
    return spark.createDataFrame(
        [(float(f_full), float(f_compact), float(delta), nodes, float(size_mb),
          bool(delta < tol and size_mb < max_mb))],
        "macro_f1_full double, macro_f1_compact double, delta double, nodes_compact bigint, "
        "size_mb double, accepted boolean")


def model_roundtrip(spark: SparkSession, tables_dir: str,
                    settings: ml.ForestSettings = FOREST) -> DataFrame:
    """Save the classifier, report its size, reload it and compare holdout scores."""
    model = load_classifier(spark, tables_dir, settings)
    path = work_dir(spark, "models", "roundtrip", _tag(spark, tables_dir), ml.settings_tag(settings))
    model.save(path)
    reloaded = ForestModel.load(spark, path)
    _, test = _holdout(spark, tables_dir)
    keyed = test.withColumn("_row", F.monotonically_increasing_id()).cache()
    a = ml.score(model, keyed).select("_row", F.col("score").alias("s1"), F.col("prediction").alias("p1"))
    b = ml.score(reloaded, keyed).select("_row", F.col("score").alias("s2"), F.col("prediction").alias("p2"))
    same = a.join(b, "_row").agg(
        F.count(F.lit(1)).alias("rows_scored"),
        F.count_if(~(F.col("s1").eqNullSafe(F.col("s2")) & F.col("p1").eqNullSafe(F.col("p2"))))
        .alias("_diff")).first()
    keyed.unpersist()
    return spark.createDataFrame([(ml.stored_size(spark, path), int(same["rows_scored"]),
                                   same["_diff"] == 0)],
                                 "size_bytes bigint, rows_scored bigint, identical boolean")


def score_requests(model: ForestModel, requests: DataFrame) -> DataFrame:
    """p_real (3 decimals), predicted class and its text label for each request."""
    scored = ml.score(model, requests)
    return scored.select(
        "solicitud_id", F.round("score", 3).alias("p_real"), F.col("prediction").cast("int"),
        F.when(F.col("prediction") == 1, "REAL").when(F.col("prediction") == 0, "falso/inform.")
        .alias("label"))


def score_new_requests(spark: SparkSession, tables_dir: str,
                       settings: ml.ForestSettings = FOREST) -> DataFrame:
    """Score every scoring request with the saved classifier and store the scored table."""
    model = load_classifier(spark, tables_dir, settings)
    requests = scan_requests(spark, table_path(tables_dir, REQUESTS))
    path = work_dir(spark, "scored_requests_batch", _tag(spark, tables_dir), ml.settings_tag(settings))
    score_requests(model, requests).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
