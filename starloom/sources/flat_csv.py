"""Parse the 25-column flat files by position from their lines (``file_id``, ``line_no``, ``line_text``).

Line 1 of a file is the header and is skipped regardless of its content; every other line is a record.
A record is valid if it is well formed and has 25 fields that all conform to their column types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    from_csv,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from starloom.functions import csv_fields
from starloom.functions.text import tidied
from starloom.operators.joins import allow_skew_join
from starloom.operators.lookups import join_lookup
from starloom.schemas import FLAT_COLUMNS, FLAT_FIELDS

_IS_RECORD = "line_no <> 1"

# Spark distinguishes "" from an empty field only if null has its own marker. This one is longer than any valid field.
_NULL_MARKER = "?" * (1 + max(field.max_length or 0 for field in FLAT_FIELDS))
# Input that Spark cannot handle safely: its parser treats NUL as an escape and U+FFFF as end of input,
# and its decimal cast expands a large exponent digit by digit.
_UNSAFE_TEXT_PATTERN = r"[\x00\x{FFFF}]|[eE][+-]?\d\d"


def split_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid records with their 25 typed columns, and the invalid records with their ``raw_line``."""
    is_valid = _is_valid(col("line_text"))
    invalid_records = (
        lines.filter(_IS_RECORD)
        .filter(~is_valid)
        .withColumnRenamed("line_text", "raw_line")
    )
    return parse_valid_records(lines.filter(is_valid)), invalid_records


def parse_valid_records(valid_lines: DataFrame) -> DataFrame:
    """Parse already validated records into 25 typed columns."""
    line = col("line_text")
    string_schema = ", ".join(f"{column} string" for column in FLAT_COLUMNS)
    native_parsed = from_csv(
        line, string_schema, {"escape": '"', "nullValue": _NULL_MARKER}
    )
    fallback_parsed = from_json(to_json(_castable_field_map(line)), string_schema)
    texts = when(line.rlike(_UNSAFE_TEXT_PATTERN), fallback_parsed).otherwise(
        native_parsed
    )
    # Keep these casts unconditional: a condition in each makes the generated code too large for the JVM to compile.
    cast_exprs = (
        f"CAST(texts.{field.name} AS {field.storage_type}) AS {field.name}"
        for field in FLAT_FIELDS
    )
    return (
        valid_lines.filter(_IS_RECORD)
        .withColumn("texts", texts)
        .selectExpr("file_id", "line_no", *cast_exprs)
    )


def validate_flat_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its error counts and whether each load version accepts it.

    Version 1 rejects a file with any invalid record. Version 2 also rejects a file with a null country.
    """
    line = col("line_text")
    is_valid = col("valid")
    counts = (
        lines.withColumn("valid", when(expr(_IS_RECORD), _is_valid(line)))
        .groupBy("file_id")
        .agg(
            count(is_valid).alias("records"),
            count_if(~is_valid).alias("invalid_records"),
            F.min(when(~is_valid, col("line_no"))).alias("first_invalid_line"),
            count_if(is_valid & line.startswith(",")).alias("null_countries"),
        )
    )
    return counts.selectExpr(
        "*",
        "invalid_records = 0 AS accepted_v1",
        "invalid_records = 0 AND null_countries = 0 AS accepted_v2",
    )


def find_field_errors(lines: DataFrame) -> DataFrame:
    """Return one row per invalid field, or one at position 0 for a record that does not parse into 25 fields."""
    line, has_shape, index, text = map(
        col, ("line_text", "has_shape", "index", "raw_value")
    )
    candidates = lines.filter(_IS_RECORD).filter(
        ~csv_fields.passes_fast_validation(line, FLAT_FIELDS)
    )
    raw_values = when(has_shape, csv_fields.parse_fields(line)).otherwise(array(line))
    return (
        candidates.withColumn(
            "has_shape", csv_fields.has_field_count(line, len(FLAT_FIELDS))
        )
        .select("*", posexplode(raw_values).alias("index", "raw_value"))
        .select(
            "file_id",
            "line_no",
            when(has_shape, index + 1).otherwise(0).alias("position"),
            when(has_shape, get(lit(list(FLAT_COLUMNS)), index)).alias("column_name"),
            when(has_shape, _field_error(text, index))
            .otherwise("shape")
            .alias("reason"),
            "raw_value",
        )
        .filter("reason IS NOT NULL")
    )


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Return one row per header position that differs from the schema, ignoring ASCII case and surrounding spaces.

    A malformed or absent header has no fields, so all 25 columns are reported as missing.
    """
    headers = lines.filter("line_no = 1").select(
        "file_id", csv_fields.parse_header(col("line_text")).alias("header")
    )
    files = lines.select("file_id").distinct().join(headers, "file_id", "left")
    name_pairs = arrays_zip(
        lit(list(FLAT_COLUMNS)).alias("expected_name"),
        coalesce("header", array()).alias("found_name"),
    )
    normalized_name = tidied("found_name")
    drift_kind = (
        when(isnull("found_name"), "missing")
        .when(isnull("expected_name"), "extra")
        .when(
            normalized_name.isin([column.upper() for column in FLAT_COLUMNS]), "moved"
        )
        .otherwise("renamed")
    )
    return (
        files.select("file_id", posexplode(name_pairs).alias("index", "pair"))
        .selectExpr("file_id", "index + 1 AS position", "pair.*")
        .filter(~normalized_name.eqNullSafe(tidied("expected_name")))
        .withColumn("kind", drift_kind)
    )


def detect_column_orders(lines: DataFrame) -> DataFrame:
    """Return the column ``positions`` for files whose header has exactly the 25 expected names in a different order."""
    # Without this guard, Spark would split every line before applying the filter on line_no.
    header = when(
        col("line_no") == 1,
        transform(csv_fields.parse_header(col("line_text")), tidied),
    )
    expected_names = lit([column.upper() for column in FLAT_COLUMNS])
    positions = transform(
        expected_names, lambda name: array_position("header", name).cast("int")
    )
    return (
        lines.filter("line_no = 1")
        .withColumn("header", header)
        .filter(
            (col("header") != expected_names)
            & (sort_array("header") == sort_array(expected_names))
        )
        .select("file_id", positions.alias("positions"))
    )


def realign_columns(lines: DataFrame, column_orders: DataFrame) -> DataFrame:
    """Reorder each line's fields to match the schema, given the materialized output of ``detect_column_orders``.

    Lines from other files, and lines without exactly 25 fields, are unchanged.
    """
    line = col("line_text")
    needs_reorder = isnotnull("positions") & csv_fields.has_field_count(
        line, len(FLAT_FIELDS)
    )
    reordered = array_join(
        transform("positions", lambda position: element_at("fields", position)), ","
    )
    return (
        join_lookup(lines, column_orders, ["file_id"], "left")
        .withColumn("fields", when(needs_reorder, csv_fields.split_raw_fields(line)))
        .select(
            "file_id",
            "line_no",
            when(isnotnull("fields"), reordered).otherwise(line).alias("line_text"),
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return files with the same records on the same lines as an earlier file, identified by ``first_file_id``.

    Files are compared by a 128-bit fingerprint aggregated across tasks, so no file has to be
    collected in one place. Headers are ignored, and a file without records is never a duplicate.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "line_no", "line_text")) for seed in range(2))
    files = (
        lines.filter(_IS_RECORD)
        .groupBy("file_id")
        .agg(count("*").alias("records"), struct(*hashes).alias("fingerprint"))
    )
    first_files = files.groupBy("records", "fingerprint").agg(
        F.min("file_id").alias("first_file_id")
    )
    joined = files.join(allow_skew_join(first_files), ["records", "fingerprint"])
    return joined.filter("file_id > first_file_id").select(
        "file_id", "first_file_id", "records"
    )


def _is_valid(line: Column) -> Column:
    """Validate a record. A regex fast path accepts nearly all valid records; the rest are checked field by field."""
    invalid_fields = F.filter(
        csv_fields.parse_fields(line),
        lambda text, index: _field_error(text, index).isNotNull(),
    )
    return (
        when(csv_fields.passes_fast_validation(line, FLAT_FIELDS), True)
        .when(
            csv_fields.has_field_count(line, len(FLAT_FIELDS)),
            size(invalid_fields) == 0,
        )
        .otherwise(False)
    )


def _field_error(text: Column, index: Column) -> Column:
    """Return the error for the field at a zero-based index, if any. Columns of the same type share a branch."""
    indexes_by_type: dict[str, list[int]] = {}
    for position, field in enumerate(FLAT_FIELDS):
        indexes_by_type.setdefault(field.type, []).append(position)
    branches = (
        when(index.isin(indexes), csv_fields.fault(text, FLAT_FIELDS[indexes[0]]))
        for indexes in indexes_by_type.values()
    )
    return coalesce(*branches)


def _castable_field_map(line: Column) -> Column:
    """Build a map from column name to field text, replacing decimals that round to zero with 0."""
    decimal_indexes = [
        index
        for index, field in enumerate(FLAT_FIELDS)
        if field.type.startswith("decimal")
    ]

    def normalize_decimal(text: Column, index: Column) -> Column:
        rounds_to_zero = F.abs(text.try_cast("double")) < csv_fields.SMALLEST_DECIMAL
        return when(index.isin(decimal_indexes) & rounds_to_zero, "0").otherwise(text)

    return map_from_arrays(
        lit(list(FLAT_COLUMNS)),
        transform(csv_fields.parse_fields(line), normalize_decimal),
    )
