"""Test A/B statistics against worked examples, brute-force results and statistical properties."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywick.functions.metrics import ctr
from tallywick.operators.experiments import resampling
from tallywick.operators.experiments.mixture import fit_binomial_mixture
from tallywick.operators.experiments.readout import experiment_readout
from tallywick.operators.experiments.significance import (
    compare_arms,
    mann_whitney_test,
    welch_test,
)
from tallywick.operators.experiments.units import Arms, smoothed_ctr
from tallywick.operators.reshape import union_with_label
from tallywick.plans.experiment import analyse_experiment
from tallywick.queries import experiments, experiments_sql
from tallywick.queries.app_data import AppData
from tallywick.queries.calendar import EXPERIMENT_WEEK
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    group_rows,
    run_duckdb_query,
)

# (likes, views) for ten users per arm.
CONTROL = [
    (2, 10),
    (4, 20),
    (1, 4),
    (6, 25),
    (3, 15),
    (5, 20),
    (2, 8),
    (8, 40),
    (0, 5),
    (4, 16),
]
TREATMENT = [
    (1, 10),
    (1, 20),
    (2, 25),
    (0, 6),
    (3, 30),
    (9, 20),
    (8, 20),
    (1, 12),
    (2, 16),
    (7, 20),
]


def create_experiment_units_df(spark, control, treatment):
    rows = [
        (group, user_id, int(likes), int(views))
        for group, arm in ((1, control), (2, treatment))
        for user_id, (likes, views) in enumerate(arm)
    ]
    schema = "exp_group int, user_id bigint, likes bigint, views bigint"
    return spark.createDataFrame(rows, schema).withColumn("ctr", ctr())


def ks_statistic(sample_a, sample_b):
    """Return the two-sample Kolmogorov-Smirnov statistic (maximum distance between empirical CDFs)."""
    sample_a, sample_b = np.sort(sample_a), np.sort(sample_b)
    points = np.concatenate([sample_a, sample_b])
    cdfs = [
        np.searchsorted(values, points, "right") / len(values)
        for values in (sample_a, sample_b)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()


@pytest.fixture(scope="module")
def two_peaks(spark):
    """Return units with a mean CTR of 0.2 in both arms and a bimodal treatment (0.1 and 0.5)."""
    rng = np.random.default_rng(1)
    views = rng.integers(30, 90, 2000)
    rates = np.repeat([0.1, 0.5], [1500, 500])
    arms = [zip(rng.binomial(views, rate), views) for rate in (0.2, rates)]
    return create_experiment_units_df(spark, *arms)


@pytest.fixture(scope="module")
def brute_force_bootstrap(sample_dir):
    """Return each quantity's observed value and 20,000 replicates using per-unit Poisson weights."""
    units = np.array(
        [row[:4] for row in run_duckdb_query(sample_dir, experiments_sql.USER_CTR)[1]]
    )
    rng, estimates = np.random.default_rng(2), {}
    for quantity, group in (("control", 1), ("treatment", 2)):
        likes, views = units[units[:, 0] == group, 2:].T
        weights = np.vstack([np.ones(len(likes)), rng.poisson(1, (20_000, len(likes)))])
        estimates[quantity] = weights @ likes / (weights @ views)
    estimates["difference"] = estimates["treatment"] - estimates["control"]
    return {quantity: (values[0], values[1:]) for quantity, values in estimates.items()}


def test_statistics_match_worked_example(spark):
    units_df = create_experiment_units_df(spark, CONTROL, TREATMENT)
    smoothed_result = welch_test(smoothed_ctr(units_df), "smoothed_ctr").first()
    tolerance = {"abs": 1e-6}
    assert welch_test(units_df, "ctr").first()[4:] == pytest.approx(
        (0.535391, 12.77029, 0.601579), **tolerance
    )
    assert mann_whitney_test(units_df, "ctr").first()[2:] == pytest.approx(
        (63.5, 0.990938, 0.321716), **tolerance
    )
    assert smoothed_result[4:] == pytest.approx(
        (0.665879, 10.8965, 0.519336), **tolerance
    )


def test_statistics_are_symmetric_when_arms_are_swapped(spark):
    units_df = create_experiment_units_df(spark, CONTROL, TREATMENT[:7])
    original, swapped = (
        compare_arms(units_df, "ctr", arms).first() for arms in (Arms(1, 2), Arms(2, 1))
    )
    assert (original.t, original.p_welch, original.p_rank) == pytest.approx(
        (-swapped.t, swapped.p_welch, swapped.p_rank)
    )
    assert original.u + swapped.u == 10 * 7


@pytest.mark.parametrize(
    ("control", "treatment", "defined"),
    [
        ([], TREATMENT, set()),
        ([(3, 0)] * 3, TREATMENT, set()),
        ([(1, 3)], TREATMENT, {"u", "p_rank"}),
        ([(1, 10)] * 37, [(7, 10)] * 41, {"u", "p_rank"}),
        ([(1, 3), (2, 6)] * 20, [(3, 9)] * 7, {"u"}),
        ([(1, 10)] * 37, TREATMENT, {"t", "p_welch", "u", "p_rank"}),
    ],
    ids=[
        "empty arm",
        "no views",
        "one user",
        "both constant",
        "all tied",
        "one constant",
    ],
)
def test_undefined_statistics_are_null(spark, control, treatment, defined):
    units_df = create_experiment_units_df(spark, control, treatment)
    result = compare_arms(units_df, "ctr").first()
    assert {
        name for name in ("t", "p_welch", "u", "p_rank") if result[name] is not None
    } == defined
    assert_rows_equal(
        welch_test(units_df, "ctr").select("t", "p_value"), [(result.t, result.p_welch)]
    )


def test_rank_test_detects_bimodal_effect_missed_by_t_test(two_peaks):
    result = compare_arms(two_peaks, "ctr").first()
    assert result.p_rank < 1e-12 and result.p_welch > 0.05


def test_mixture_recovers_both_components(two_peaks):
    components = (
        fit_binomial_mixture(two_peaks).where("exp_group = 2").orderBy("rate").collect()
    )
    assert [row.component for row in components] == ["low", "high"]
    actual = [value for row in components for value in (row.share, row.rate)]
    assert actual == pytest.approx([0.75, 0.1, 0.25, 0.5], abs=0.01)


def test_mixture_matches_numpy_after_fifty_em_iterations(two_peaks):
    expected = []
    for arm, units_pdf in two_peaks.toPandas().groupby("exp_group"):
        likes = units_pdf.likes.to_numpy()[:, None]
        views = units_pdf.views.to_numpy()[:, None]
        share = np.array([0.5, 0.5])
        rate = np.array([0.1, 0.4])
        for _ in range(50):
            weight = share * rate**likes * (1 - rate) ** (views - likes)
            weight /= weight.sum(axis=1, keepdims=True)
            share = weight.mean(axis=0)
            rate = (weight * likes).sum(0) / (weight * views).sum(0)
        expected += zip(
            [arm] * 2,
            ["low", "high"],
            [len(units_pdf)] * 2,
            share.tolist(),
            rate.tolist(),
        )
    assert_rows_equal(fit_binomial_mixture(two_peaks.repartition(3)), expected)


def test_grouped_readout_isolates_experiments_and_reports_better_arm(spark):
    rng = np.random.default_rng(0)

    def simulate_arm(rate):
        return [(likes, 40) for likes in rng.binomial(40, rate, 400)]

    shared_arm = simulate_arm(0.5)
    units_by_outcome = {
        "control": create_experiment_units_df(
            spark, simulate_arm(0.3), simulate_arm(0.2)
        ),
        "treatment": create_experiment_units_df(
            spark, simulate_arm(0.05), simulate_arm(0.1)
        ),
        "undecided": create_experiment_units_df(spark, shared_arm, shared_arm),
    }
    combined_rows = experiment_readout(
        union_with_label(units_by_outcome, "expected"), keys=["expected"]
    ).collect()
    assert len(combined_rows) == 21
    for expected, rows in group_rows(combined_rows, "expected", order="method").items():
        standalone_rows = (
            experiment_readout(units_by_outcome[expected]).orderBy("method").collect()
        )
        assert [row.statistic for row in rows] == pytest.approx(
            [row.statistic for row in standalone_rows]
        )
        assert all(
            (row.better_arm or "undecided") == row.conclusion == expected
            for row in rows
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_all_experiments_readout_matches_sql_and_majority_vote(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    readout_df = experiments.all_experiments_readout(spark, data_dir)
    readouts = group_rows(readout_df.collect(), "experiment_id", order="method")
    columns, expected_rows = run_duckdb_query(
        data_dir, experiments_sql.TESTS_PER_EXPERIMENT
    )
    assert len(readouts) == len(expected_rows)
    for expected in (dict(zip(columns, row)) for row in expected_rows):
        rows = {row.method: row for row in readouts[expected["experiment_id"]]}
        actual = rows["welch"].statistic, rows["mann_whitney"].p_value
        assert len(rows) == 7 and actual == pytest.approx(
            (expected["t"], expected["p_rank"])
        )
        has_majority = sum(bool(row.significant) for row in rows.values()) >= 4
        conclusion = has_majority and rows["bootstrap"].better_arm or "undecided"
        assert {row.conclusion for row in rows.values()} == {conclusion}
        assert all(
            bool(row.significant) == bool(row.better_arm) for row in rows.values()
        )

    id_query = f"""SELECT experiment_id FROM experiments WHERE start_day = '{EXPERIMENT_WEEK.start}'
                  AND end_day = '{EXPERIMENT_WEEK.end}'
                  AND (control_group, treatment_group) = (1, 2)"""
    if tables == "sample_dir":
        rows = readouts[run_duckdb_query(data_dir, id_query)[1][0][0]]
        standalone_df = experiments.ctr_experiment_readout(spark, data_dir)
        assert_rows_equal(
            standalone_df.select("method", "statistic", "p_value"),
            [row[1:4] for row in rows],
        )


def test_mixture_handles_large_counts_and_extreme_rates(spark):
    units_df = create_experiment_units_df(
        spark, [(0, 10**12), (0, 10**11)], [(9, 5), (10**9, 10**9), (0, 4000)]
    )
    assert_rows_equal(
        fit_binomial_mixture(units_df),
        [
            (1, "low", 2, 1.0, 0.0),
            (1, "high", 2, 0.0, 0.4),
            (2, "low", 3, 1 / 3, 0.0),
            (2, "high", 3, 2 / 3, 1.0),
        ],
    )


def test_bootstrap_distribution_matches_brute_force(
    spark, sample_dir, brute_force_bootstrap
):
    replicates_pdf = experiments.ctr_poisson_bootstrap(spark, sample_dir).toPandas()
    assert sorted(replicates_pdf["replicate"]) == list(range(1, 2001))
    for quantity, column in resampling.QUANTITIES.items():
        assert (
            ks_statistic(replicates_pdf[column], brute_force_bootstrap[quantity][1])
            < 0.04
        )


def test_bootstrap_summary_matches_brute_force(
    spark, sample_dir, brute_force_bootstrap
):
    summary = experiments.bootstrap_summary(spark, sample_dir).collect()
    assert {row.quantity for row in summary} == set(brute_force_bootstrap)
    for row in summary:
        observed, values = brute_force_bootstrap[row.quantity]
        assert row.observed == pytest.approx(observed)
        assert abs(row.boot_mean - values.mean()) < 0.1 * values.std()
        cdf_at_bounds = [
            (values <= bound).mean() for bound in (row.ci_low, row.ci_high)
        ]
        assert cdf_at_bounds == pytest.approx([0.025, 0.975], abs=0.015)
        assert row.boot_min < row.ci_low < row.ci_high < row.boot_max
        assert row.separated is False


def test_bootstrap_summary_flags_clearly_different_arms_as_separated(spark):
    units_df = create_experiment_units_df(
        spark, [(5, 10), (6, 10)] * 50, [(1, 10), (2, 10)] * 50
    )
    replicates_df = resampling.poisson_bootstrap(
        units_df, replicates=300, with_observed=True
    )
    assert_rows_equal(
        resampling.bootstrap_summary(replicates_df).select("separated"), [(True,)] * 3
    )


def test_bootstrap_histograms_match_brute_force(
    spark, sample_dir, brute_force_bootstrap
):
    rows = experiments.bootstrap_histograms(spark, sample_dir).collect()
    for quantity, (_, values) in brute_force_bootstrap.items():
        bins = group_rows(rows, "quantity", order="bin")[quantity]
        assert 12 <= len(bins) <= 90 and [row.bin for row in bins] == list(
            range(len(bins))
        )
        assert [row.bin_high for row in bins[:-1]] == [row.bin_low for row in bins[1:]]
        cdf = np.cumsum([row.replicates for row in bins]) / 2000
        assert cdf[-1] == 1
        assert cdf == pytest.approx(
            [(values < row.bin_high).mean() for row in bins], abs=0.04
        )


def test_every_registered_experiment_is_bootstrapped(
    spark, sample_dir, brute_force_bootstrap
):
    rows = experiments.all_experiments_bootstrap(spark, sample_dir).collect()
    registry_query = "SELECT * EXCLUDE (title) FROM experiments"
    ids_by_design = {
        tuple(design): exp_id
        for exp_id, *design in run_duckdb_query(sample_dir, registry_query)[1]
    }
    assert len(rows) == 3 * len(ids_by_design)
    reference_id = ids_by_design[EXPERIMENT_WEEK.start, EXPERIMENT_WEEK.end, 1, 2]
    for row in group_rows(rows, "experiment_id")[reference_id]:
        observed, values = brute_force_bootstrap[row.quantity]
        assert row.observed == pytest.approx(observed)
        assert (values <= row.ci_high).mean() == pytest.approx(0.975, abs=0.015)


def test_resampling_depends_on_seed_but_not_partitioning(two_peaks):
    def collect_replicates(units_df, seed):
        return sorted(
            resampling.poisson_bootstrap(units_df, replicates=260, seed=seed).collect()
        )

    shuffled_df = two_peaks.orderBy(F.desc("views")).repartition(5)
    assert len(collect_replicates(two_peaks, 1)) == 260
    assert (
        collect_replicates(two_peaks, 1)
        == collect_replicates(shuffled_df, 1)
        != collect_replicates(two_peaks, 2)
    )
    trials_df = resampling.run_aa_tests(two_peaks, "ctr", trials=20)
    assert_rows_equal(
        resampling.run_aa_tests(shuffled_df, "ctr", trials=20), trials_df.collect()
    )


def test_aa_tests_have_nominal_false_positive_rate(spark, sample_dir):
    units = run_duckdb_query(sample_dir, experiments_sql.USER_CTR)[1]
    ctrs = np.array([row[4] for row in units if row[0] == 1 and row[4] is not None])
    trials = experiments.aa_split_tests(spark, sample_dir).toPandas()
    assert sorted(trials.trial) == list(range(1, 1001))
    assert (trials.n_a + trials.n_b == len(ctrs)).all()
    assert np.allclose(
        trials.n_a * trials.mean_a + trials.n_b * trials.mean_b, ctrs.sum()
    )
    ss_within = (trials.n_a - 1) * trials.var_a + (trials.n_b - 1) * trials.var_b
    ss_means = trials.n_a * trials.mean_a**2 + trials.n_b * trials.mean_b**2
    assert np.allclose(ss_within + ss_means, np.square(ctrs).sum())
    assert trials.n_a.var() == pytest.approx(len(ctrs) / 4, rel=0.15)
    assert 0.03 <= (trials.p_value < 0.05).mean() <= 0.07


def test_resampling_returns_null_statistics_for_empty_input(spark, empty_dir):
    replicates_df = experiments.ctr_poisson_bootstrap(spark, empty_dir)
    assert_rows_equal(
        replicates_df, [(replicate, None, None, None) for replicate in range(1, 2001)]
    )
    trials_df = experiments.aa_split_tests(spark, empty_dir)
    assert_rows_equal(
        trials_df, [(trial, 0, 0, *[None] * 5) for trial in range(1, 1001)]
    )
    readout_df = experiments.ctr_experiment_readout(spark, empty_dir).drop("method")
    assert_rows_equal(readout_df, [[None] * 5] * 7)


def test_analyse_experiment_matches_reference_results_and_writes_tables(
    spark, sample_dir, brute_force_bootstrap, tmp_path
):
    def fetch_rows(query):
        return run_duckdb_query(sample_dir, query)[1]

    feed_path = AppData(spark, sample_dir).feed_path
    readout_df = analyse_experiment(spark, feed_path, str(tmp_path), EXPERIMENT_WEEK)
    expected = [
        ("welch", *fetch_rows(experiments_sql.CTR_WELCH_TEST)[0][4::2]),
        (
            "smoothed_welch",
            *fetch_rows(experiments_sql.SMOOTHED_CTR_WELCH_TEST)[0][4::2],
        ),
        ("mann_whitney", *fetch_rows(experiments_sql.CTR_RANK_TEST)[0][2::2]),
        *[(row[0], *row[3:]) for row in fetch_rows(experiments_sql.BUCKET_TESTS)],
    ]
    assert_rows_equal(
        readout_df.where("method != 'bootstrap'").drop("better_arm", "conclusion"),
        [
            (method, statistic, p, None, None, p < 0.05)
            for method, statistic, p in expected
        ],
    )
    (bootstrap,) = readout_df.where("method = 'bootstrap'").collect()
    observed, values = brute_force_bootstrap["difference"]
    assert (bootstrap.statistic, bootstrap.p_value) == (pytest.approx(observed), None)
    assert (values <= bootstrap.ci_low).mean() == pytest.approx(0.025, abs=0.015)
    assert bootstrap.significant == (not bootstrap.ci_low <= 0 <= bootstrap.ci_high)
    queries_by_table = {
        "arms": experiments_sql.ARM_SUMMARY,
        "ctr_histogram": experiments_sql.CTR_HISTOGRAM,
    }
    for table, query in queries_by_table.items():
        assert_matches_sql(spark.read.parquet(str(tmp_path / table)), sample_dir, query)
