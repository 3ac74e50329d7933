"""Every query of the library by name, as functions of (spark, tables_dir)."""

from __future__ import annotations

from incidentlab.plans import evaluation as _e
from incidentlab.plans import profiling as _p
from incidentlab.plans import sampling as _s
from incidentlab.plans import incidents as _n
from incidentlab.plans import ingest as _i
from incidentlab.plans import modeling as _m
from incidentlab.plans import spatial as _g
from incidentlab.plans import triage as _t
from incidentlab.streaming import intake as _si
from incidentlab.streaming import scoring as _ss


def queries() -> dict:
    q = {}
    for name in ("scan_reports", "clean_reports_audited", "rate_by_channel", "rate_by_borough",
                 "rate_by_day_band", "histogram", "ordered_counts", "class_balance",
                 "spearman_matrix", "contingency", "chi_square_cramers_v", "category_mix",
                 "row_profile", "approx_category_cardinality", "approx_numeric_quartiles",
                 "data_dictionary", "category_cardinality", "value_counts", "describe_numeric",
                 "missing_report", "duplicate_report", "numeric_summary", "iqr_outliers",
                 "box_stats", "clip_upper"):
        q[name] = getattr(_p, name)
    for name in ("confusion_matrix", "classification_metrics", "classification_report",
                 "roc_curve", "roc_auc", "compare_models", "permutation_importance",
                 "error_rate_by_group", "false_negatives_by_group", "majority_baseline"):
        q[name] = getattr(_e, name)
    for name in ("sample_n", "stratified_split", "stratified_subsample", "stratified_folds"):
        q[name] = getattr(_s, name)
    for name in ("project_to_metres", "unproject", "radius_neighbours", "k_distance_curve",
                 "dense_share", "dbscan", "cluster_overview", "cluster_profile", "cluster_shape",
                 "name_clusters", "silhouette", "cluster_rate_band", "cluster_trend", "dense_vs_noise_rate",
                 "hotspot_points", "requests_in_hotspots"):
        q[name] = getattr(_g, name)
    for name in ("impute_mode", "impute_median", "one_hot", "standardize", "balanced_weights",
                 "encode_features", "random_forest", "mlp", "grid_search", "train_report_classifier",
                 "leakage_experiment", "compact_model_check", "model_roundtrip", "score_new_requests"):
        q[name] = getattr(_m, name)
    q["link_duplicate_reports"] = _n.link_duplicate_reports
    q["triage_new_requests"] = _t.triage_new_requests
    q["majority_baseline"] = _e.majority_baseline
    q["ingest_intake_feed"] = _i.ingest_intake_feed
    q["stream_intake_upsert"] = _si.stream_intake_upsert
    q["stream_score_requests"] = _ss.stream_score_requests
    return q
