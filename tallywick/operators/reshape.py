"""DataFrame reshaping helpers: unpivoting, unions, schema casting and gap filling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallywick.functions.labels import dimension_label

SLICE_COLUMNS = ("dimension", "dimension_value")


def unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot dimensions to ``dimension`` and a labelled ``dimension_value``, retaining ``keep``."""
    dimension_structs = [
        F.struct(
            F.lit(name).alias("dimension"),
            dimension_label(name).alias("dimension_value"),
        )
        for name in dimensions
    ]
    return df.select(*keep, F.inline(F.array(*dimension_structs)))


def create_literal_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a DataFrame from constant expressions, to union with data that may lack some groups."""
    return spark.range(1, numPartitions=1).select(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames as in ``union_all``, recording each row's source name in ``label_col``."""
    return union_all(
        df.withColumn(label_col, F.lit(name)) for name, df in dfs_by_name.items()
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to ``schema``. An invalid cast fails the job regardless of ANSI mode."""
    source_schema = df.schema

    def cast_field(field: StructField) -> Column:
        value = F.col(field.name)
        if source_schema[field.name].dataType == field.dataType:
            return value
        error_prefix = F.lit(
            f"{field.name} does not fit {field.dataType.simpleString()}: "
        )
        cast_error = F.raise_error(F.concat(error_prefix, value.cast("string")))
        cast_value = F.coalesce(
            value.try_cast(field.dataType), F.when(value.isNotNull(), cast_error)
        )
        return cast_value.alias(field.name)

    return df.select(*[cast_field(field) for field in schema])


def fill_gaps(
    counts: DataFrame,
    keys: Sequence[str],
    position_col: str,
    count_col: str,
    bounds: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Add a row with ``count_col`` set to 0 for each integer or date missing from ``position_col``.

    Each group is filled from its first to its last position, or across ``bounds`` if given.
    """
    position = F.col(position_col)
    lower_bound, upper_bound = bounds or (position, position)
    window = Window.partitionBy(*keys).orderBy(position_col)
    spans = counts.withColumns(
        {
            "_from": F.coalesce(F.lag(position_col).over(window) + 1, lower_bound),
            "_through": F.when(
                F.lead(position_col).over(window).isNull(), upper_bound
            ).otherwise(position),
        }
    )
    filled = spans.withColumn("_at", F.explode(F.sequence("_from", "_through")))
    return filled.withColumns(
        {
            count_col: F.when(F.col("_at") == position, F.col(count_col)).otherwise(0),
            position_col: F.col("_at"),
        }
    ).select(*counts.columns)
