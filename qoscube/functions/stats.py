"""Distribution functions used by the statistical tests.

The two-sided p-value of Student's t uses the regularised incomplete beta
function, evaluated by its continued fraction (modified Lentz method):
P(|T| > |t|) = I_{v / (v + t^2)}(v / 2, 1 / 2) for v degrees of freedom.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_TINY = 1e-300


def _beta_fraction(a: float, b: float, x: float) -> float:
    def guard(v: float) -> float:
        return _TINY if abs(v) < _TINY else v

    c, d = 1.0, 1.0 / guard(1.0 - (a + b) * x / (a + 1.0))
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        step = m * (b - m) * x / ((a + m2 - 1.0) * (a + m2))
        d = 1.0 / guard(1.0 + step * d)
        c = guard(1.0 + step / c)
        h *= d * c
        step = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))
        d = 1.0 / guard(1.0 + step * d)
        c = guard(1.0 + step / c)
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularised_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom (null when undefined)."""
    if t is None or dof is None or math.isnan(t) or math.isnan(dof) or dof <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return regularised_beta(dof / 2.0, 0.5, dof / (dof + t * t))


def t_test_p_value(t, dof):
    """Column of two-sided p-values for columns ``t`` and ``dof`` (Arrow-batched Python).

    This module is pickled by value, so Python workers need not have the
    package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @pandas_udf(DoubleType())
    def p_value(t_values: pd.Series, dof_values: pd.Series) -> pd.Series:
        return pd.Series([t_two_sided_p(a, b) for a, b in zip(t_values, dof_values)], dtype="float64")

    return p_value(t, dof)
