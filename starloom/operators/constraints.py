"""Not-null, length, primary-key and foreign-key constraints, which Parquet itself does not enforce.

The ``verify_*`` functions validate a load and raise on a violation. The others report on stored data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count_if,
    isnan,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    to_json,
    zeroifnull,
)

from starloom.operators.joins import union_all
from starloom.operators.lookups import join_lookup
from starloom.schemas import Field, StarFrames, Table


class ConstraintViolation(Exception):
    """A load violated declared constraints and was not published. ``breaches`` holds the count per constraint."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            "; ".join(f"{rule} ({count})" for rule, count in sorted(violations.items()))
        )
        self.breaches = dict(violations)


def raise_on_violation(counts: Mapping[str, int | None]) -> None:
    """Raise ``ConstraintViolation`` if any rule has at least one violation."""
    if violations := {rule: count for rule, count in counts.items() if count}:
        raise ConstraintViolation(violations)


def is_missing(field: Field) -> Column:
    """True where the column is null or, for doubles, NaN."""
    return (
        isnull(field.name) | isnan(field.name)
        if field.type == "double"
        else isnull(field.name)
    )


def column_rules(table_name: str, fields: Iterable[Field]) -> dict[str, Column]:
    """Map a description of each not-null or length violation to the predicate that detects it."""
    rules = {}
    for field in fields:
        column = f"{table_name}.{field.name}"
        if field.required:
            rules[f"{column} is null"] = is_missing(field)
        if field.max_length:
            rules[f"{column} is longer than {field.max_length}"] = (
                length(field.name) > field.max_length
            )
    return rules


def verify_not_null(source_df: DataFrame, table: Table) -> None:
    """Raise ``ConstraintViolation`` if a table's source rows violate any of its not-null constraints.

    Parquet statistics make this nearly free for valid data, and an invalid load fails before any shuffle.
    """
    raise_on_violation(
        {
            f"{table.name}.{f.name} is null": source_df.filter(is_missing(f)).count()
            for f in table.required_fields
        }
    )


def verify_keys(star: StarFrames, *, unique_facts: bool = True) -> None:
    """Raise ``ConstraintViolation`` on null or duplicate primary keys, or on orphan foreign keys.

    The check is exact and needs no join: ids are packed into 64-bit words, with one bitmap for primary
    keys and one for foreign keys, so sequential ids shrink 64-fold before the shuffle and a hot key is
    a single bit. With ``unique_facts=False``, duplicate fact ids are allowed, as in an adopted star schema.
    """
    keys = [*star.members, "fact_id"] if unique_facts else list(star.members)
    fact_keys = star.facts.select(posexplode(array(*keys)).alias("key", "id"))
    fact_keys = fact_keys.withColumn("primary", col("key") == len(star.members))
    dimension_keys = [
        members.selectExpr(
            f"{keys.index(key)} AS key", f"{key} AS id", "true AS primary"
        )
        for key, members in star.members.items()
    ]
    bits = union_all([fact_keys, *dimension_keys]).selectExpr(
        "*", "id >> 6 AS word", "1L << int(id & 63) AS bit"
    )
    bitmaps = bits.groupBy("key", "word").agg(
        count_if("primary").alias("primary_rows"),
        bit_or(F.expr("IF(primary, bit, 0)")).alias("existing"),
        bit_or(F.expr("IF(primary, 0, bit)")).alias("used"),
    )
    checks = {
        "is null": "IF(word IS NULL, primary_rows, 0)",
        "is repeated": "IF(word IS NULL, 0, primary_rows - bit_count(existing))",
        "has no member": "bit_count(used & ~existing)",
    }
    counts = bitmaps.groupBy("key").agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in checks.items())
    )
    raise_on_violation(
        {
            f"{keys[row.key]} {name}": row[name]
            for row in counts.collect()
            for name in checks
        }
    )


def find_orphan_foreign_keys(star: StarFrames, key: str) -> DataFrame:
    """Return foreign key values with no dimension member, as ``missing_id``, ``facts`` and ``first_fact_id``.

    References are aggregated before the join, so a hot key is one row by the time it is shuffled.
    """
    references = star.facts.filter(isnotnull(key)).groupBy(key)
    reference_counts = references.agg(
        F.count("*").alias("facts"), F.min("fact_id").alias("first_fact_id")
    )
    return reference_counts.join(star.members[key], key, "left_anti").withColumnRenamed(
        key, "missing_id"
    )


def find_unreferenced_ids(star: StarFrames, key: str) -> DataFrame:
    """Return the ``member_id`` of each dimension member that no fact references."""
    referenced_ids = star.facts.select(key).distinct()
    return (
        star.members[key]
        .join(referenced_ids, key, "left_anti")
        .select(col(key).alias("member_id"))
    )


def offending_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's null and duplicate primary keys, as ``table_name``, ``key_value`` and ``row_count``."""
    counts = union_all(
        df.groupBy(table.key)
        .count()
        .select(*_row_identifier_columns(table), col("count").alias("row_count"))
        for table, df in tables.items()
    )
    return counts.filter("key_value IS NULL OR row_count > 1")


def primary_key_report(
    tables: Mapping[Table, DataFrame], invalid_keys: DataFrame
) -> DataFrame:
    """Count each table's rows and primary-key violations, given the materialised result of ``offending_keys``.

    Full rows are compared only for duplicate keys, and only after identical rows have been deduplicated.
    """
    row_counts = [
        df.select(lit(table.name).alias("table_name"), F.count("*").alias("row_count"))
        for table, df in tables.items()
    ]
    violations = invalid_keys.selectExpr(
        "table_name",
        "IF(key_value IS NULL, row_count, 0) AS null_keys",
        "IF(key_value IS NULL, 0, 1) AS repeated_keys",
        "IF(key_value IS NULL, 0, row_count - 1) AS surplus_rows",
    )
    versions = union_all(
        _rows_with_duplicate_keys(table, df, invalid_keys)
        for table, df in tables.items()
    ).distinct()
    version_counts = versions.groupBy("table_name", "key_value").count()
    conflicts = version_counts.selectExpr(
        "table_name", "IF(count > 1, 1, 0) AS conflicting_keys"
    )
    metrics = (
        "row_count",
        "null_keys",
        "repeated_keys",
        "conflicting_keys",
        "surplus_rows",
    )
    return (
        union_all([*row_counts, violations, conflicts])
        .groupBy("table_name")
        .agg(*(zeroifnull(F.sum(metric)).alias(metric) for metric in metrics))
        .selectExpr("*", "null_keys = 0 AND repeated_keys = 0 AS passed")
    )


def not_null_report(
    table_name: str, df: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Count the missing values of each field in a single scan, returning one row per field."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        *(count_if(is_missing(f)).alias(f.name) for f in fields),
    )
    return counts.unpivot("row_count", None, "column_name", "null_rows").selectExpr(
        f"'{table_name}' AS table_name",
        "column_name",
        "row_count",
        "null_rows",
        "null_rows = 0 AS passed",
    )


def _row_identifier_columns(table: Table) -> tuple[Column, Column]:
    return lit(table.name).alias("table_name"), col(table.key).alias("key_value")


def _rows_with_duplicate_keys(
    table: Table, df: DataFrame, invalid_keys: DataFrame
) -> DataFrame:
    duplicate_keys = invalid_keys.filter(col("table_name") == table.name).select(
        col("key_value").alias(table.key)
    )
    duplicate_rows = join_lookup(df, duplicate_keys, [table.key], "left_semi")
    return duplicate_rows.select(
        *_row_identifier_columns(table), to_json(struct("*")).alias("row")
    )
