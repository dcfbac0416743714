"""A/B test queries for the CTR effect of the new recommendations (group 2 vs. control group 1)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.operators import ranks
from tallywick.operators.experiments import buckets, readout, resampling, units
from tallywick.operators.experiments.mixture import fit_binomial_mixture
from tallywick.operators.experiments.significance import (
    compare_arms,
    mann_whitney_test,
    sample_ratio_test,
    welch_test,
)
from tallywick.operators.histograms import compute_histogram
from tallywick.operators.reshape import SLICE_COLUMNS
from tallywick.plans.experiment import analyse_all_experiments, analyse_experiment
from tallywick.queries.app_data import AppData
from tallywick.queries.calendar import EXPERIMENT_WEEK
from tallywick.schemas import EXPERIMENTS_SCHEMA
from tallywick.session import materialize, new_run_dir
from tallywick.sources.logs import read_with_schema_check

_EXPERIMENT_KEYS = ("experiment_id",)


def ctr_experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis and return the statistic and verdict for each of the seven methods."""
    feed = AppData(spark, data_dir).feed_path
    output = new_run_dir(spark, "experiment")
    return analyse_experiment(spark, feed, output, EXPERIMENT_WEEK).drop(
        "better_arm", "conclusion"
    )


def experiment_user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likes, views and CTR for every user in the two arms."""
    return units.user_ctr(AppData(spark, data_dir).feed(), EXPERIMENT_WEEK)


def experiment_arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each arm's size, user overlap and overall CTR as a sanity check before testing."""
    return units.arm_summary(experiment_user_ctr(spark, data_dir))


def ctr_exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six exact quantiles of user CTR per arm, without interpolation."""
    percentiles = [10, 25, 50, 75, 90, 99]
    return ranks.compute_exact_quantiles(
        experiment_user_ctr(spark, data_dir), "ctr", percentiles, ["exp_group"]
    )


def ctr_midranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by CTR across both arms, assigning the average rank to ties."""
    user_ctr_df = experiment_user_ctr(spark, data_dir).select(*units.UNIT_KEY, "ctr")
    return ranks.with_midranks(user_ctr_df, "ctr")


def smoothed_user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each user's CTR towards their arm's to reduce noise from users with few views."""
    return units.smoothed_ctr(experiment_user_ctr(spark, data_dir)).drop("ctr")


def bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR and the 0.9 quantile of user CTR for each arm's 50 hash buckets."""
    return buckets.bucket_metrics(experiment_user_ctr(spark, data_dir))


def ctr_histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of user CTR per arm, using shared, automatically sized bins."""
    return compute_histogram(
        experiment_user_ctr(spark, data_dir), "ctr", by=["exp_group"], count="users"
    )


def bucket_ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of bucket CTR, using 20 equal-width bins over each arm's own range."""
    bucket_totals_df = buckets.bucket_totals(experiment_user_ctr(spark, data_dir))
    return compute_histogram(
        bucket_totals_df, "bucket_ctr", bins=20, keys=["exp_group"], count="n_buckets"
    )


def ctr_two_peak_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a binomial mixture per arm, returning the low and high components' weights and CTRs."""
    return fit_binomial_mixture(experiment_user_ctr(spark, data_dir))


def ctr_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on user CTR."""
    return welch_test(experiment_user_ctr(spark, data_dir), "ctr")


def ctr_mann_whitney_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test on user CTR."""
    return mann_whitney_test(experiment_user_ctr(spark, data_dir), "ctr")


def smoothed_ctr_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on smoothed user CTR."""
    return welch_test(smoothed_user_ctr(spark, data_dir), "smoothed_ctr")


def bucket_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch and Mann-Whitney tests on bucket CTR, and Mann-Whitney on bucket 0.9 quantiles."""
    return readout.run_bucket_tests(bucket_metrics(spark, data_dir))


def ctr_poisson_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's overall CTR and their difference for 2,000 user bootstrap replicates."""
    return resampling.poisson_bootstrap(experiment_user_ctr(spark, data_dir))


def bootstrap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals and whether they show a difference between arms."""
    replicates_df = resampling.poisson_bootstrap(
        experiment_user_ctr(spark, data_dir), with_observed=True
    )
    return resampling.bootstrap_summary(replicates_df)


def bootstrap_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of each arm's bootstrapped CTR and of the difference."""
    return resampling.bootstrap_histograms(
        materialize(ctr_poisson_bootstrap(spark, data_dir))
    )


def aa_split_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run A/A t-tests on 1,000 random splits of the control arm to show the false positive rate."""
    control_df = experiment_user_ctr(spark, data_dir).filter(
        units.Arms().roles()["control"]
    )
    return resampling.run_aa_tests(control_df, "ctr")


def _load_registered_experiment_units(spark: SparkSession, data_dir: str) -> DataFrame:
    data = AppData(spark, data_dir)
    registry_df = read_with_schema_check(
        spark, data.experiments_path, EXPERIMENTS_SCHEMA
    )
    return units.units_by_experiment(data.feed(), registry_df)


def all_experiments_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven methods on every registered experiment, with the winning arm and conclusion."""
    data = AppData(spark, data_dir)
    output = new_run_dir(spark, "experiments")
    return analyse_all_experiments(spark, data.feed_path, data.experiments_path, output)


def all_experiments_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch and Mann-Whitney CTR tests on each registered experiment's own dates and groups."""
    return compare_arms(
        _load_registered_experiment_units(spark, data_dir), "ctr", keys=_EXPERIMENT_KEYS
    )


def all_experiments_sample_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each registered experiment for sample ratio mismatch (SRM) against an even split."""
    return sample_ratio_test(
        _load_registered_experiment_units(spark, data_dir), keys=_EXPERIMENT_KEYS
    )


def all_experiments_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap intervals for arm CTRs and their difference per registered experiment."""
    replicates_df = resampling.poisson_bootstrap(
        _load_registered_experiment_units(spark, data_dir),
        keys=_EXPERIMENT_KEYS,
        with_observed=True,
    )
    return resampling.bootstrap_summary(replicates_df, keys=_EXPERIMENT_KEYS)


def experiment_segment_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch and Mann-Whitney CTR tests within each gender, OS and age segment.

    No multiple-testing correction is applied.
    """
    segment_units_df = units.units_by_segment(
        AppData(spark, data_dir).feed(), EXPERIMENT_WEEK
    )
    return compare_arms(segment_units_df, "ctr", keys=SLICE_COLUMNS)


def experiment_tenure_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch and Mann-Whitney CTR tests for existing users and users new to the app mid-test."""
    tenure_units_df = units.units_by_tenure(
        AppData(spark, data_dir).feed(), EXPERIMENT_WEEK
    )
    return compare_arms(tenure_units_df, "ctr", keys=["tenure"])


def experiment_day_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch and Mann-Whitney CTR tests on the cumulative data through each experiment day."""
    cumulative_units_df = units.cumulative_units_by_day(
        AppData(spark, data_dir).feed(), EXPERIMENT_WEEK
    )
    return compare_arms(cumulative_units_df, "ctr", keys=["through_day"])
