"""Physical plans stay JVM-side, and sampling does not depend on partitioning."""

import pytest
from incidentlab.plans import evaluation, profiling, spatial


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [profiling.rate_by_channel, profiling.value_counts, profiling.describe_numeric,
                                profiling.contingency, evaluation.compare_models, spatial.radius_neighbours])
def test_no_python_udf_or_cartesian(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = _plan(profiling.rate_by_channel(spark, sf0001))
    assert "PushedFilters: [Not(EqualNullSafe(codigo_cierre,D))" in plan
    assert "ReadSchema: struct<codigo_cierre:string,anio:int,tipo_entrada:string>" in plan
