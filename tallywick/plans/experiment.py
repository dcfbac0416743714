"""End-to-end analysis of a single A/B test or of all registered experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.operators.experiments.readout import experiment_readout
from tallywick.operators.experiments.units import (
    Arms,
    arm_summary,
    units_by_experiment,
    user_ctr,
)
from tallywick.operators.histograms import compute_histogram
from tallywick.periods import Period
from tallywick.schemas import EXPERIMENTS_SCHEMA
from tallywick.sources.logs import read_with_schema_check, read_feed
from tallywick.sources.tables import write_and_read_back, write_and_read_back_all


def analyse_experiment(
    spark: SparkSession,
    feed: str,
    output: str,
    period: Period,
    control: int = 1,
    treatment: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Test whether the treatment changed CTR using seven methods, and return their results.

    The log is scanned once to build ``units``, from which ``arms`` (sample sizes),
    ``ctr_histogram`` and ``readout`` are derived. All tables are written under ``output``.
    """
    arms = Arms(control, treatment)
    units = write_and_read_back(
        user_ctr(read_feed(spark, feed), period, arms), f"{output}/units"
    )
    results = {
        "readout": experiment_readout(units, arms, seed=seed),
        "arms": arm_summary(units),
        "ctr_histogram": compute_histogram(
            units, "ctr", by=["exp_group"], count="users"
        ),
    }
    return write_and_read_back_all(results, output)["readout"]


def analyse_all_experiments(
    spark: SparkSession, feed: str, experiments: str, output: str, seed: int = 0
) -> DataFrame:
    """Test every registered experiment using seven methods, and report the winning arm.

    Writes the same tables as ``analyse_experiment`` with an added ``experiment_id``, in one scan of
    the log. ``exp_group`` is normalised to 1 for control and 2 for treatment, regardless of the
    original group IDs.
    """
    keys = ["experiment_id"]
    registry = read_with_schema_check(spark, experiments, EXPERIMENTS_SCHEMA)
    units = write_and_read_back(
        units_by_experiment(read_feed(spark, feed), registry), f"{output}/units"
    )
    results = {
        "readout": experiment_readout(units, seed=seed, keys=keys),
        "arms": arm_summary(units.filter(Arms().either()), keys),
        "ctr_histogram": compute_histogram(
            units, "ctr", keys=keys, by=["exp_group"], count="users"
        ),
    }
    return write_and_read_back_all(results, output)["readout"]
