"""Test ranks, quantiles, histograms and lookup joins against NumPy and plain Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywick.operators.histograms import compute_histogram
from tallywick.operators.joins import join_lookup
from tallywick.operators.ranks import compute_exact_quantiles, with_midranks
from tests.helpers import assert_rows_equal, settings

RNG = np.random.default_rng(0)
EXTREME_VALUES = [0.0, -0.0, 5e-324, -5e-324, 1.7e308, -1.7e308]
SAMPLES = {
    "mixed signs": [*RNG.normal(size=300).round(1).tolist(), *EXTREME_VALUES],
    "narrow": (1 + RNG.integers(0, 50, 200) * 1e-12).tolist(),
    "one hot value": [0.0] * 200 + RNG.random(400).tolist(),
    None: [3.0],
}


@pytest.fixture(scope="module")
def values(spark):
    rows = [
        (name, value) for name, sample in SAMPLES.items() for value in [*sample, None]
    ]
    return spark.createDataFrame(rows, "sample string, x double")


def test_midranks(values):
    expected = [
        (
            name,
            x,
            sum(other < x for other in sample) + (sample.count(x) + 1) / 2,
            sample.count(x),
        )
        for name, sample in SAMPLES.items()
        for x in sample
    ]
    actual = with_midranks(values, "x", ["sample"]).collect()
    assert len(actual) == len(expected) and set(map(tuple, actual)) == set(expected)


def test_exact_quantiles(values):
    percentiles = [0, 29, 50, 90, 100]
    expected = [
        (
            name,
            pct,
            len(sample),
            sorted(sample)[min(pct * len(sample) // 100, len(sample) - 1)],
        )
        for name, sample in SAMPLES.items()
        for pct in percentiles
    ]
    actual = compute_exact_quantiles(values, "x", percentiles, ["sample"]).collect()
    assert set(map(tuple, actual)) == set(expected)


def test_p90_of_one_to_ten_is_ten(spark):
    assert_rows_equal(
        compute_exact_quantiles(spark.range(1, 11), "id", [90]), [(90, 10, 10)]
    )
    assert_rows_equal(compute_exact_quantiles(spark.range(0), "id", [90]), [])


@pytest.mark.parametrize("bins", [None, 20])
@pytest.mark.parametrize(
    "sample", [RNG.normal(size=1024), RNG.lognormal(0, 2, 500), RNG.random(64)]
)
def test_histogram_matches_numpy(spark, sample, bins):
    quartiles = np.percentile(sample, [25, 75])
    n = len(sample)
    freedman_diaconis_bins = min(
        np.ptp(sample) * n ** (1 / 3) / (2 * np.ptp(quartiles)), 2 * np.sqrt(n)
    )
    counts, edges = np.histogram(
        sample, bins or int(np.ceil(max(np.log2(n) + 1, freedman_diaconis_bins)))
    )
    df = spark.createDataFrame([(x,) for x in sample.tolist()], "x double")
    expected = zip(
        range(len(counts)), edges.tolist(), edges[1:].tolist(), counts.tolist()
    )
    assert_rows_equal(compute_histogram(df, "x", bins), expected)


@pytest.mark.parametrize("bins", [None, 20])
def test_constant_values_produce_single_bin(spark, bins):
    assert_rows_equal(
        compute_histogram(spark.range(5).withColumn("x", F.lit(0.3)), "x", bins),
        [(0, 0.3, 0.3, 5)],
    )


def test_lookup_too_large_to_broadcast_uses_salted_join(spark):
    skewed_df = spark.range(300).withColumn("key", F.least("id", F.lit(2)))
    lookup_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "c")], "key bigint, label string"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_lookup(
            skewed_df, lookup_df, ["key"], salt_by=["id"], max_broadcast_rows=2
        )
        assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key").collect())
