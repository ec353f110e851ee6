"""Data quality audits of the staging table: which rows a load would drop, fan out or double-count, and why."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    when,
    zeroifnull,
)

from starloom.functions.text import join_matching_names
from starloom.operators.dimensions import extract_members
from starloom.operators.facts import with_weight
from starloom.operators.joins import all_not_null, allow_skew_join
from starloom.schemas import (
    COUNTRY_ATTRIBUTE_COLUMNS,
    FLAT_COLUMNS,
    HEALTH_STATS,
    STAR_V1,
    STAR_V2,
)
from starloom.sources.inputs import read_staged, read_table
from starloom.storage import ScratchSpace

# Reported rates that can be recomputed, as check name -> (rate column, multiplier, numerator, denominator).
RATE_CHECKS = {
    "wrong_incidence": (
        "cases_per_100k",
        100_000,
        "breast_cancer_cases",
        "women_population",
    ),
    "wrong_death_rate": (
        "deaths_per_100k",
        100_000,
        "breast_cancer_deaths",
        "women_population",
    ),
    "wrong_mortality": (
        "mortality_rate",
        100,
        "breast_cancer_deaths",
        "breast_cancer_cases",
    ),
}
RATE_TOLERANCE = Decimal("0.01")


def dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the staged rows that produce no version 1 fact, grouped by which natural key columns are null."""
    staged_df = read_staged(spark, data_dir)
    null_checks = {
        flat_name: isnull(column)
        for flat_name, column in zip(FLAT_COLUMNS, staged_df.columns)
        if column in STAR_V1.match_columns
    }
    return (
        staged_df.filter(~all_not_null(STAR_V1.match_columns))
        .groupBy(join_matching_names(null_checks).alias("null_columns"))
        .agg(
            count("*").alias("row_count"),
            F.sum("breast_cancer_cases").alias("lost_cases"),
            F.sum("breast_cancer_deaths").alias("lost_deaths"),
            bool_or(~all_not_null(STAR_V2.match_columns)).alias("dropped_in_v2"),
        )
    )


def fan_out_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each version's joins would change row and case counts per country, without running them."""
    staged_df = read_staged(spark, data_dir)
    cases = zeroifnull("breast_cancer_cases").cast("bigint")
    in_v1 = all_not_null(STAR_V1.match_columns).cast("int")
    v2_weight = when(all_not_null(STAR_V2.match_columns), col("weight")).otherwise(0)
    totals_df = (
        with_weight(staged_df, STAR_V2.dimensions, ScratchSpace(spark))
        .groupBy("country_name")
        .agg(
            count("*").alias("staged_rows"),
            F.sum(cases).alias("staged_cases"),
            F.sum(in_v1).alias("v1_facts"),
            F.sum(in_v1 * cases).alias("v1_cases"),
            F.sum(v2_weight).alias("v2_facts"),
            F.sum(v2_weight * cases).alias("v2_cases"),
        )
    )
    # In version 1 all rows of a country have the same fan-out, so the weight is applied after aggregation.
    member_counts_df = (
        extract_members(staged_df, STAR_V1.dimension("country_id"))
        .groupBy("country_name")
        .count()
    )
    return (
        totals_df.join(member_counts_df, "country_name")
        .withColumns(
            {name: col(name) * col("count") for name in ("v1_facts", "v1_cases")}
        )
        .withColumnRenamed("country_name", "country")
        .drop("count")
    )


def country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variants of each country with conflicting attributes, which cause the join fan-out in version 1."""
    variants_df = (
        read_table(spark, data_dir, HEALTH_STATS)
        .filter("country IS NOT NULL")
        .groupBy("country", *COUNTRY_ATTRIBUTE_COLUMNS)
        .agg(count("*").alias("row_count"))
    )
    conflict_checks = {
        column: (F.min(column) != F.max(column))
        | count(column).between(1, count("*") - 1)
        for column in COUNTRY_ATTRIBUTE_COLUMNS
    }
    country_stats_df = variants_df.groupBy("country").agg(
        count("*").alias("variants"),
        F.max("row_count").alias("most_rows"),
        join_matching_names(conflict_checks).alias("differing_columns"),
    )
    is_most_frequent = col("row_count") == col("most_rows")
    return variants_df.join(
        allow_skew_join(country_stats_df.filter("variants > 1")), "country"
    ).select(
        *variants_df.columns,
        "variants",
        is_most_frequent.alias("is_commonest"),
        "differing_columns",
    )


def repeated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate rows, which every mart would count once per copy."""
    grouped_reports = read_table(spark, data_dir, HEALTH_STATS).groupBy(*FLAT_COLUMNS)
    return grouped_reports.agg(count("*").alias("copies")).filter("copies > 1")


def rate_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports per country whose rates differ by more than 0.01 from those recomputed from their counts."""
    return (
        read_table(spark, data_dir, HEALTH_STATS)
        .groupBy("country")
        .agg(
            count("*").alias("reports"),
            *(
                count_if(_is_rate_mismatch(*check)).alias(name)
                for name, check in RATE_CHECKS.items()
            ),
            count_if(col("breast_cancer_deaths") > col("breast_cancer_cases")).alias(
                "deaths_above_cases"
            ),
        )
    )


def _is_rate_mismatch(
    rate: str, multiplier: int, numerator: str, denominator: str
) -> Column:
    """Compare a rate with ``multiplier * numerator / denominator``, cross-multiplying to avoid rounding error."""
    divisor = col(denominator)
    scaled_error = F.abs(
        col(rate) * divisor - col(numerator).cast("bigint") * multiplier
    )
    return (divisor > 0) & (scaled_error > divisor * RATE_TOLERANCE)
