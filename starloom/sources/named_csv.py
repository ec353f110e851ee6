"""Parse the cleaned export by header name from its lines (``file_id``, ``line_no``, ``line_text``).

Each file has its own column order and may have extra columns. Every non-blank line after the header
is a record.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from starloom.functions import csv_fields
from starloom.operators.lookups import HotKeys, join_lookup

# The header names required by the split step, mapped to the SQL type each is read as.
REQUIRED_COLUMNS = {
    "REGION": "string",
    "URBANIZATION_RATE": "double",
    "GDP_PER_CAPITA": "double",
    "ACCESS_TO_CARE": "double",
    "EDUCATION_LEVEL": "string",
    "HEALTHCARE_EXPENDITURE": "double",
    "SURVIVAL_RATE": "double",
    "BREAST_CANCER_CASES": "double",
    "BREAST_CANCER_DEATHS": "double",
}

# Strings treated as missing values, whether quoted or not.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_IS_RECORD = "line_no <> 1 AND trim(line_text) <> ''"
# Value kinds in type-widening order: integer, floating point, string.
_WHOLE, _NUMBER, _WORD = range(3)


def describe_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header`` names, ``records`` count and ``fault`` (null if it is valid).

    A file is invalid if a line is malformed, its header is missing a required column or a line has
    more fields than the header.
    """
    line = col("line_text")
    file_stats = (
        lines.withColumn(
            "width",
            when(
                csv_fields.is_well_formed(line), size(csv_fields.split_raw_fields(line))
            ),
        )
        .groupBy("file_id")
        .agg(
            count_if(expr(_IS_RECORD)).alias("records"),
            F.max("width").alias("widest_line"),
            F.min(when(isnull("width"), col("line_no"))).alias("first_malformed"),
        )
    )
    headers = lines.filter("line_no = 1").select(
        "file_id", csv_fields.parse_header(line).alias("header")
    )
    missing_columns = array_except(
        lit(list(REQUIRED_COLUMNS)), coalesce("header", array())
    )
    error = (
        when(col("first_malformed") == 0, "the file cannot be read as CSV text")
        .when(
            isnotnull("first_malformed"),
            format_string("line %d is malformed", "first_malformed"),
        )
        .when(
            size(missing_columns) > 0,
            format_string("the header lacks %s", array_join(missing_columns, ", ")),
        )
        .when(
            col("widest_line") > size("header"),
            "a line has more fields than the header",
        )
    )
    return file_stats.join(headers, "file_id", "left").select(
        "file_id", "header", "records", error.alias("fault")
    )


def read_records(
    lines: DataFrame, files: DataFrame, dtypes: Mapping[str, str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Parse the required columns of each record in the valid files, given the materialized ``describe_files`` output.

    Missing values, fields beyond the end of a short record and non-numeric text in numeric columns
    become null. If a header name is duplicated, its first occurrence is used.
    """
    positions = transform(
        lit(list(dtypes)), lambda name: array_position("header", name).cast("int")
    )
    layouts = files.filter("fault IS NULL").select(
        "file_id", positions.alias("positions")
    )
    texts = {
        name.lower(): csv_fields.unquoted(
            try_element_at("fields", get("positions", index))
        )
        for index, name in enumerate(dtypes)
    }
    values = (
        _parse_value(col(name), sql_type).alias(name)
        for name, sql_type in zip(texts, dtypes.values())
    )
    return (
        join_lookup(
            lines.filter(_IS_RECORD),
            layouts,
            ["file_id"],
            hot=HotKeys(lines, ["file_id"]),
        )
        .withColumn("fields", csv_fields.split_raw_fields(col("line_text")))
        .withColumns(texts)
        .select("file_id", "line_no", *values)
    )


def read_inferred(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Like ``read_records``, but infer the narrowest type that fits each column's values across all files."""
    is_first = col("position") == array_position("header", col("column_name"))
    columns = (
        infer_types(lines, files)
        .filter("records > 0")
        .join(files, "file_id")
        .filter(is_first)
    )
    inferred_types = columns.filter(col("column_name").isin(*REQUIRED_COLUMNS)).select(
        "column_name", "inferred_type"
    )
    type_pairs = set(map(tuple, inferred_types.distinct().collect()))
    merged_types = {
        name: next(
            (
                sql_type
                for sql_type in ("string", "double", "bigint")
                if (name, sql_type) in type_pairs
            ),
            default,
        )
        for name, default in REQUIRED_COLUMNS.items()
    }
    return read_records(lines, files, merged_types)


def infer_types(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Infer the type of each column in each valid file from all of its values.

    A column is ``bigint`` if every record holds a 64-bit integer, ``double`` if every non-missing value
    is numeric, and ``string`` otherwise or if the file has no records.
    """
    line, text, records, non_null_count, widest_kind = map(
        col, ("line_text", "text", "records", "present", "widest_kind")
    )
    fits_bigint = text.try_cast("bigint").isNotNull()
    kind = (
        when(
            csv_fields.matches(text, csv_fields.INTEGER_PATTERN),
            when(fits_bigint, _WHOLE).otherwise(_NUMBER),
        )
        .when(csv_fields.matches(text, csv_fields.NUMBER_PATTERN), _NUMBER)
        .when(~text.isin(*NA_VALUES), _WORD)
    )
    column_stats = (
        lines.filter(_IS_RECORD)
        .filter(csv_fields.is_well_formed(line))
        .select(
            "file_id",
            posexplode(csv_fields.split_raw_fields(line)).alias("index", "raw"),
        )
        .withColumn("text", csv_fields.unquoted(col("raw")))
        .withColumn("kind", kind)
        .groupBy("file_id", "index")
        .agg(count("kind").alias("present"), F.max("kind").alias("widest_kind"))
    )
    inferred_type = (
        when((records == 0) | (widest_kind == _WORD), "string")
        .when((non_null_count == records) & (widest_kind == _WHOLE), "bigint")
        .otherwise("double")
    )
    columns = files.filter("fault IS NULL").select(
        "*", posexplode("header").alias("index", "column_name")
    )
    return columns.join(column_stats, ["file_id", "index"], "left").select(
        "file_id",
        (col("index") + 1).alias("position"),
        "column_name",
        inferred_type.alias("inferred_type"),
        "records",
        (records - zeroifnull(non_null_count)).alias("missing_values"),
    )


def _parse_value(text: Column, sql_type: str) -> Column:
    if sql_type == "string":
        return when(~text.isin(*NA_VALUES), text)
    return when(
        csv_fields.matches(text, csv_fields.NUMBER_PATTERN), text.cast(sql_type)
    )
