"""Replay stored logs, unchanged and in arrival order, to backfill or test a streaming job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.sources import files
from tallywick.sources.tables import write_and_read_back
from tallywick.streaming.landing import StreamingJob

NUM_DELIVERIES = 3


def compute_delivery_boundaries(
    log: DataFrame, arrival: str = "loaded_at", num_deliveries: int = NUM_DELIVERIES
) -> list[str]:
    """Return the approximate quantiles that split a log into deliveries of similar size.

    The quantiles are computed on the ``arrival`` column, which must be non-null, and cast to strings.
    """
    probabilities = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    quantiles = (
        log.agg(
            F.percentile_approx(arrival, probabilities, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    return quantiles[:-1]


def delivery_number(
    log: DataFrame, arrival: str = "loaded_at", num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Return each row's zero-based delivery index, bucketed by ``compute_delivery_boundaries``."""
    data_type = log.schema[arrival].dataType
    boundaries = [
        F.lit(value).cast(data_type)
        for value in compute_delivery_boundaries(log, arrival, num_deliveries)
    ]
    return sum(
        ((F.col(arrival) > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )


def replay(
    job: StreamingJob,
    logs: Sequence[DataFrame],
    arrival: str = "loaded_at",
    num_deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the logs through a new job in ``num_deliveries`` deliveries and return its table.

    The job stops after each delivery and resumes from its checkpoint once the next has landed.
    Each delivery is copied with a separate scan, since a single partitioned write would sort the log.
    """
    spark = job.spark
    delivery_col = delivery_number(logs[0], arrival, num_deliveries)
    staging_to_landing = {
        f"{job.folder}/waiting/{n}": f"{job.folder}/landing/{n}"
        for n in range(len(logs))
    }
    for delivery_id in range(num_deliveries):
        for log, schema, (staging_dir, landing_dir) in zip(
            logs, job.inputs, staging_to_landing.items(), strict=True
        ):
            files.ensure_dir(spark, landing_dir)
            delivery_df = log.filter(delivery_col == delivery_id).select(*schema.names)
            if not write_and_read_back(
                delivery_df, f"{staging_dir}/{delivery_id}"
            ).isEmpty():
                files.rename(
                    spark,
                    f"{staging_dir}/{delivery_id}",
                    f"{landing_dir}/{delivery_id}",
                )
        job.run(list(staging_to_landing.values()))
    return job.table()
