"""A classifier whose probabilities can be taken at their word.

A forest orders reports well, but the share of its votes is not the share of real
reports.  Some labelled rows are therefore kept from the forest, and a rising curve
from votes to shares (isotonic regression) is fitted to them.  Everything is one
``PipelineModel`` of stock stages, fitted on all rows by Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlab.functions.frames import with_scalars
from incidentlab.functions.quantiles import exact_quantiles
from incidentlab.functions.ranking import order_bucket
from incidentlab.ml import features as fe
from incidentlab.operators.cleaning import CATEGORICAL_FEATURES, NUMERIC_FEATURES, FeatureSpec, select_features


@dataclass(frozen=True)
class CalibratedSettings:
    trees: int = 60
    max_depth: int = 10
    min_leaf: int = 20
    seed: int = 42

    @property
    def tag(self) -> str:
        return f"t{self.trees}-d{self.max_depth}-l{self.min_leaf}-s{self.seed}"


def fit_calibrated(train: DataFrame, calibration: DataFrame, settings: CalibratedSettings = CalibratedSettings(),
                   spec: FeatureSpec = FeatureSpec()) -> PipelineModel:
    """Forest fitted on ``train`` and its curve on ``calibration``, rows the forest never saw.

    An input that is known only at closing raises ``ValueError``.
    """
    seen = select_features(train, spec).withColumn("label", F.col(spec.target).cast("double"))
    forest = RandomForestClassifier(
        numTrees=settings.trees, maxDepth=settings.max_depth, minInstancesPerNode=settings.min_leaf, seed=settings.seed,
        probabilityCol="votes", rawPredictionCol="vote_counts", predictionCol="vote", maxMemoryInMB=1024)
    fitted = Pipeline(stages=[*fe.forest_preprocessing(seen, CATEGORICAL_FEATURES, NUMERIC_FEATURES), forest]).fit(seen)
    curve = IsotonicRegression(featuresCol="votes", featureIndex=1, labelCol="label", predictionCol="calibrated")
    unseen = select_features(calibration, spec).withColumn("label", F.col(spec.target).cast("double"))
    return PipelineModel(stages=[fitted, curve.fit(fitted.transform(unseen))])


def with_probability(model: PipelineModel, rows: DataFrame, out: str = "p_real") -> DataFrame:
    """``rows`` with the calibrated probability that each is real; null where a numeric input is null."""
    complete = F.lit(True)
    for name in NUMERIC_FEATURES:
        complete = complete & F.col(name).isNotNull()
    return (model.transform(rows).withColumn(out, F.when(complete, F.col("calibrated")))
            .select(*rows.columns, out))


def calibration_table(scored: DataFrame, p: str = "p_real", target: str = "real", groups: int = 10) -> DataFrame:
    """Mean probability, share of real rows and their gap in ``groups`` equal groups by probability."""
    rows = scored.where(F.col(p).isNotNull()).select(F.col(p).alias("p"), F.col(target).cast("double").alias("real"))
    names = [f"_q{i}" for i in range(1, groups)]
    bounds = exact_quantiles(rows, [], "p", [i / groups for i in range(1, groups)], names)
    grouped = with_scalars(rows, bounds.select(F.array(*names).alias("_bounds"))).groupBy(
        (order_bucket(F.col("p"), F.col("_bounds")) + 1).alias("part"))
    return grouped.agg(F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p"), F.avg("real").alias("share_real")).withColumn(
        "gap", F.abs(F.col("mean_p") - F.col("share_real")))


@dataclass(frozen=True)
class Costs:
    """What a unit sent in vain, a missed incident and a human verification cost."""
    in_vain: float = 1.0
    missed: float = 1.0
    verification: float = 0.25


def cheapest_action(p: Column, costs: Costs = Costs()) -> tuple[Column, Column]:
    """The action of least expected cost at probability ``p``, and that cost.

    Ties and an unknown probability go to verification.
    """
    dispatch, hold, verify = costs.in_vain * (1 - p), costs.missed * p, F.lit(costs.verification)
    action = (F.when(p.isNull() | (verify <= F.least(dispatch, hold)), "verificar")
              .when(dispatch <= hold, "despachar").otherwise("no despachar"))
    return action, F.when(p.isNull(), verify).otherwise(F.least(dispatch, hold, verify))
