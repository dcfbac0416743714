"""Fit a two-component binomial mixture to a bimodal CTR distribution."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallywick.operators.experiments.units import Arms
from tallywick.operators.reshape import create_literal_df
from tallywick.session import materialize

# Initial like rate of each component. The components start with equal mixing weights.
INITIAL_RATES = {"low": 0.1, "high": 0.4}

_COMPONENT_SCHEMA = "struct<exp_group: int, component: string, users: long, share: double, rate: double>"

# Spark returns null for ln(0), which here means the row has zero likelihood under the component.
_LOG_WEIGHT_SQL = """coalesce(
    ln(mixture[{n}].share)
    + if(likes > 0, likes * ln(mixture[{n}].rate), 0)
    + if(views > likes, (views - likes) * log1p(-mixture[{n}].rate), 0),
    double('-infinity')) AS log_weight_{n}"""
_MEMBERSHIP_SQL = (
    "users / (1 + exp(log_weight_{other} - log_weight_{n})) AS members_{n}"
)
_EXPECTED_TOTALS_SQL = (
    "array(sum(members_{n}), sum(members_{n} * likes), sum(members_{n} * views))"
)


def fit_binomial_mixture(
    units: DataFrame, arms: Arms = Arms(), iterations: int = 50
) -> DataFrame:
    """Estimate the user ``share`` and like ``rate`` of the low and high components in each arm.

    Runs expectation-maximisation (EM) on user counts per (views, likes) pair, with likes capped at
    views. Each iteration is one distributed aggregation, and only the two arms' parameters pass
    through the driver between iterations.
    """
    arm = arms.roles()["treatment"].cast("int").alias("arm")
    user_counts = materialize(
        units.filter(arms.either() & (F.col("views") > 0))
        .groupBy(arm, "views", F.least("likes", "views").alias("likes"))
        .agg(F.count("*").alias("users"))
    )
    mixtures = [
        [
            {"exp_group": exp_group, "component": name, "share": 0.5, "rate": rate}
            for name, rate in INITIAL_RATES.items()
        ]
        for exp_group in (arms.control, arms.treatment)
    ]
    for _ in range(iterations):
        for arm, users, *expected_totals in _compute_expected_totals(
            user_counts, mixtures
        ):
            for component, (members, likes, views) in zip(
                mixtures[arm], expected_totals
            ):
                rate = likes / views if views else component["rate"]
                component.update(users=users, share=members / users, rate=rate)
    fitted = create_literal_df(
        units.sparkSession, F.inline(F.flatten(_mixture_literal(mixtures)))
    )
    return fitted.filter(F.col("users").isNotNull())


def _mixture_literal(mixtures: list[list[dict]]) -> Column:
    """Build an array literal. Unlike numbers it is not inlined, so iterations reuse the codegen."""
    return F.from_json(
        F.lit(json.dumps(mixtures)), f"array<array<{_COMPONENT_SCHEMA}>>"
    )


def _compute_expected_totals(
    user_counts: DataFrame, mixtures: list[list[dict]]
) -> list[Row]:
    """E-step: return each arm's user count and expected users, likes and views per component."""

    def format_per_component(template: str) -> list[str]:
        return [template.format(n=n, other=1 - n) for n in (0, 1)]

    return (
        user_counts.withColumn("mixture", _mixture_literal(mixtures)[F.col("arm")])
        .selectExpr(
            "*",
            *format_per_component(_LOG_WEIGHT_SQL),
            *format_per_component(_MEMBERSHIP_SQL),
        )
        .groupBy("arm")
        .agg(F.sum("users"), *map(F.expr, format_per_component(_EXPECTED_TOTALS_SQL)))
        .collect()
    )
