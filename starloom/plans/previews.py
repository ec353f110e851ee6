"""Low-cost approximate profiling queries for planning a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starloom.functions.bands import BANDED_COLUMNS
from starloom.operators import estimates
from starloom.operators.sampling import stratified_sample
from starloom.schemas import (
    COUNTRY_ATTRIBUTE_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
    DIMENSION_KEYS,
    FACTOR_COLUMNS,
    HEALTH_STATS,
    HEALTHCARE_COLUMNS,
    STORED_FACTS,
)
from starloom.sources.inputs import read_table
from starloom.sources.warehouse import Warehouse

DIMENSION_COLUMNS = {
    "country": ("country", *COUNTRY_ATTRIBUTE_COLUMNS),
    "demographics": DEMOGRAPHIC_COLUMNS,
    "factors": FACTOR_COLUMNS,
    "healthcare": HEALTHCARE_COLUMNS,
}
SURVIVAL_SAMPLE = "survival_sample"


def dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dimension's cardinality to within a few percent, overall and by region."""
    counts = estimates.estimate_distinct_counts(
        read_table(spark, data_dir, HEALTH_STATS), "region", DIMENSION_COLUMNS
    )
    return counts.withColumnsRenamed(
        {"name": "dimension", "estimate": "estimated_members"}
    )


def band_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (10, 33, 50, 67, 90)
) -> DataFrame:
    """Estimate quantiles of the five banded columns to help choose band thresholds."""
    quantiles = estimates.estimate_quantiles(
        read_table(spark, data_dir, HEALTH_STATS), BANDED_COLUMNS, percents
    )
    return quantiles.withColumn("quantile", col("quantile").cast("decimal(10,2)"))


def common_keys(
    spark: SparkSession, data_dir: str, min_frequency: float = 0.0075
) -> DataFrame:
    """Find hot foreign keys that would skew a join: every value in at least 1% of the facts, and none under 0.5%."""
    hot_keys = estimates.common_values(
        read_table(spark, data_dir, STORED_FACTS), DIMENSION_KEYS, min_frequency
    )
    return hot_keys.selectExpr(
        "column_name AS key_column", "value AS key_value", "estimate AS estimated_rows"
    )


def sampled_survival(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    sample_size: int = 500,
    seed: int = 1,
) -> DataFrame:
    """Write a stratified random sample and use it to estimate mean survival by region and HDI category."""
    strata = ["region", "hdi_category"]
    reports = read_table(spark, data_dir, HEALTH_STATS).filter(
        "survival_rate IS NOT NULL"
    )
    with Warehouse(spark, target).load() as load:
        sample = load.replace(
            SURVIVAL_SAMPLE,
            stratified_sample(reports, strata, sample_size, seed, load.scratch),
        )
    return sample.groupBy(*strata).agg(
        F.max("stratum_rows").alias("reports"),
        count("*").alias("sample_rows"),
        (F.sum("survival_rate").cast("double") / count("*")).alias(
            "estimated_survival"
        ),
    )
