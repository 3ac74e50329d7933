"""Laws of the forest that grows one tree per task."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from incidentlab.operators import hotspots


def test_trend_has_every_month_for_every_cluster(spark):
    rows = spark.createDataFrame([(0, 2022, 1, 1), (0, 2022, 1, 0), (1, 2022, 2, 0), (-1, 2022, 3, 1)],
                                 "cluster long, anio int, mes int, real int")
    found = {(r.cluster, r.mes): (r.n, r.real, r.pct_real) for r in hotspots.cluster_trend(rows).collect()}
    assert found == {(0, 1): (2, 1, 50.0), (0, 2): (0, 0, None), (0, 3): (0, 0, None),
                     (1, 1): (0, 0, None), (1, 2): (1, 0, 0.0), (1, 3): (0, 0, None)}
    assert hotspots.cluster_trend(rows.where(F.lit(False))).count() == 0
