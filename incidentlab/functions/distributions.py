"""Tail probabilities of standard distributions as vectorised column functions.

Spark SQL has no incomplete gamma function, so the chi-square upper tail is
a pandas UDF over Arrow batches (used on one-row test results, never in a
row-level hot path).  The regularized upper incomplete gamma Q(a, x) is
evaluated by its power series for x < a + 1 and by Lentz's continued
fraction otherwise.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions with the UDF, so Python workers need not
# import the library (on a cluster it is often installed on the driver only).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-15
_MAX_ITER = 10_000


def _gamma_q(a: float, x: float) -> float:
    if x is None or a is None or math.isnan(x) or math.isnan(a) or a <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    log_prefix = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(_MAX_ITER):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(log_prefix))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return min(1.0, math.exp(log_prefix) * h)


def chi2_survival(x: float, dof: float) -> float:
    """P(X > x) for a chi-square variable with ``dof`` degrees of freedom."""
    if dof is None or x is None or dof <= 0:
        return float("nan")
    return _gamma_q(dof / 2.0, x / 2.0)


@F.pandas_udf(T.DoubleType())
def chi2_sf(x: pd.Series, dof: pd.Series) -> pd.Series:
    """Column version of :func:`chi2_survival`; null inputs give null."""
    out = [None if (pd.isna(a) or pd.isna(k) or k <= 0) else chi2_survival(float(a), float(k))
           for a, k in zip(x, dof)]
    return pd.Series(out, dtype="float64")
