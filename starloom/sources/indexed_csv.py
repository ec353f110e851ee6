"""Read and write CSV exports whose first column is an unnamed row index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.numbers import nan_as_null, format_plain_decimal


def write_indexed_csv(indexed: DataFrame, folder: str) -> None:
    """Write CSV to a new folder, leaving the first column unnamed and upper-casing the other column names.

    Missing values are written as empty fields, and numbers without scientific notation. Each part
    file includes the header, and row order is preserved across part files.
    """
    index_column, *columns = indexed.columns
    dtypes = dict(indexed.dtypes)
    values = [
        format_plain_decimal(nan_as_null(c)) if dtypes[c] == "double" else c
        for c in columns
    ]
    formatted = indexed.select(index_column, *values).toDF(
        "", *(column.upper() for column in columns)
    )
    formatted.write.csv(
        folder,
        header=True,
        emptyValue="",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_indexed_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read an indexed CSV export by column position, failing on any value that does not match ``schema``."""
    return spark.read.csv(
        folder, schema=schema, header=True, escape='"', mode="FAILFAST"
    )
