"""Read and write tab-separated UTF-8 files with a header line.

Fields are never quoted. Null is written as ``\\N``, and tabs, line breaks and backslashes are
escaped with a backslash. Each row is therefore one line, which keeps large files splittable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallywick.functions.fields import (
    EMPTY_FIELD,
    NULL_FIELD,
    escape,
    is_missing,
    unescape,
)
from tallywick.sources import files

_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "quote": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _quoted_col(name: str) -> Column:
    return F.col("`{}`".format(name.replace("`", "``")))


def _encode_field(field: StructField) -> Column:
    value = _quoted_col(field.name)
    text = escape(value) if field.dataType == StringType() else value.cast("string")
    return F.coalesce(text, F.lit(NULL_FIELD))


def _decode_field(field: StructField) -> Column:
    # The CSV reader parses an empty field as null.
    text = F.coalesce(_quoted_col(field.name), F.lit(""))
    if field.dataType == StringType():
        return F.when(text != NULL_FIELD, unescape(text)).alias(field.name)
    error_message = F.concat(
        F.lit(f"{field.name} is not {field.dataType.simpleString()}: "), text
    )
    value = F.coalesce(text.try_cast(field.dataType), F.raise_error(error_message))
    return F.when(~is_missing(text), value).alias(field.name)


def write_tsv(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with one TSV file per partition of ``rows``, each with a header."""
    first_col, *other_cols = map(_encode_field, rows.schema)
    if all(field.dataType == StringType() for field in rows.schema):
        # Readers skip blank lines, so add a placeholder to rows whose fields are all blank.
        is_blank = ~F.concat(first_col, *other_cols).rlike(r"[^\x00-\x20]")
        first_col = F.when(is_blank, F.concat(first_col, F.lit(EMPTY_FIELD))).otherwise(
            first_col
        )
    encoded_df = rows.select(first_col, *other_cols).toDF(*rows.columns)
    files.check_safe_to_overwrite(rows.sparkSession, folder)
    # The writer quotes fields that start with the comment character. No field starts with a tab.
    encoded_df.write.mode("overwrite").options(
        **_TSV_OPTIONS, emptyValue="", comment="\t"
    ).csv(folder)


def read_tsv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read files in the ``write_tsv`` format, failing on a wrong header, field count or value.

    Without a schema the types are inferred, which costs an extra pass over the files.
    """
    if schema is None:
        inference_reader = spark.read.options(
            **_TSV_OPTIONS, inferSchema=True, nullValue=NULL_FIELD
        )
        schema = inference_reader.csv(path).schema
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = spark.read.options(**_TSV_OPTIONS).csv(
        path, string_schema, mode="FAILFAST", enforceSchema=False
    )
    return raw_df.select(*[_decode_field(field) for field in schema])
