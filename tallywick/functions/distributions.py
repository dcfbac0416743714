"""P-values and quantiles. P-values use the Commons Math special functions bundled with Spark."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMMONS_MATH_SPECIAL_PACKAGE = "org.apache.commons.math3.special"


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    return F.reflect(
        F.lit(f"{_COMMONS_MATH_SPECIAL_PACKAGE}.{class_name}"),
        F.lit(method),
        *double_args,
    ).cast("double")


def normal_p_value(z: Column) -> Column:
    """Return twice the standard normal upper tail at ``z``, capped at 1; null if ``z`` is null."""
    return F.when(
        z.isNotNull(),
        F.least(_call_special_function("Erf", "erfc", z / math.sqrt(2)), F.lit(1.0)),
    )


def student_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of Student's t-distribution; null if either argument is null."""
    t_squared, half = t * t, F.lit(0.5)
    tail_prob = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, half
    )
    # Near t = 0, dof / (dof + t^2) rounds to 1, so use the complement of the central probability.
    central_prob = _call_special_function(
        "Beta", "regularizedBeta", t_squared / (dof + t_squared), half, dof / 2
    )
    return F.when(
        dof.isNotNull(),
        F.when(t_squared < 1, 1 - central_prob).when(t_squared >= 1, tail_prob),
    )


def student_quantile(probability: float, dof: Column) -> Column:
    """Approximate the Student's t quantile using series 26.7.5 of Abramowitz and Stegun.

    With five or more degrees of freedom, the error at the 95% level is below 1e-4.
    """
    z = NormalDist().inv_cdf(probability)
    terms = [
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]
    return sum(
        (term / dof**power for power, term in enumerate(terms, start=1)), F.lit(z)
    )
