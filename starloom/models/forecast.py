"""Death rate forecasts for each country, based on its history.

The rate is modelled as a constant yearly percentage change: a log-linear trend fitted to the yearly
rates with inverse-variance weights. This needs only a few sums per country, so all countries are
fitted in one aggregation.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    ln,
    sequence,
    sqrt,
    when,
)

from starloom.operators.summaries import aggregate_by_country
from starloom.schemas import StarFrames
from starloom.sources.inputs import read_stored_star
from starloom.storage import ScratchSpace

# Prior standard deviation of the yearly trend. Shrinks trends fitted on little data towards zero.
PRIOR_TREND_DEVIATION = 0.02
# Relative standard deviation of a yearly rate beyond Poisson noise, as the reporting areas differ by year.
YEARLY_DEVIATION = 0.05
# Added to a country's squared errors, so a few years that agree by chance do not give too narrow an interval.
PRIOR_SQUARED_ERROR = 2
# Avoids log(0) for a year or country with no deaths.
CONTINUITY_CORRECTION = 0.5


def yearly_deaths(star: StarFrames) -> DataFrame:
    """Sum ``deaths`` and ``women`` by non-null country name and year, over the facts where both are valid."""
    facts = star.facts.filter(
        "year IS NOT NULL AND breast_cancer_deaths >= 0 AND women_population > 0"
    )
    totals = aggregate_by_country(
        StarFrames(facts, star.members), ["country_name", "year"], ["deaths", "women"]
    )
    return totals.filter("country_name IS NOT NULL").selectExpr(
        "country_name",
        "year",
        "double(deaths_sum) AS deaths",
        "double(women_sum) AS women",
    )


def fit_trends(history: DataFrame) -> DataFrame:
    """Fit a trend per country to ``yearly_deaths`` output. Each window partition has one row per year.

    ``level`` is the log rate in the ``centre`` year, and ``trend`` is the yearly change in the log
    rate. ``noise`` is the variance of a year's observed value around the fitted level.
    """
    country_window = Window.partitionBy("country_name")
    deaths, women, weight, year = map(col, ("deaths", "women", "weight", "year"))
    min_rate = CONTINUITY_CORRECTION / F.sum(women).over(country_window)
    expected_deaths = women * greatest(
        F.sum(deaths).over(country_window) / F.sum(women).over(country_window), min_rate
    )
    log_rate = ln((deaths + CONTINUITY_CORRECTION) / women)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(country_window) / F.sum(weight).over(
            country_window
        )

    weighted_history = history.withColumn(
        "weight", 1 / (1 / expected_deaths + YEARLY_DEVIATION**2)
    ).withColumns(
        {
            "level": ln(greatest(weighted_mean(deaths / women), min_rate)),
            "centre": weighted_mean(year),
            "y": log_rate - weighted_mean(log_rate),
        }
    )
    x, y = year - col("centre"), col("y")
    count = F.count("*")
    sum_xx = F.sum(weight * x * x)
    sum_xy = F.sum(weight * x * y)
    sum_yy = F.sum(weight * y * y)
    squared_error = when(count > 2, sum_yy - sum_xy * sum_xy / sum_xx).otherwise(0)
    dispersion = (squared_error + PRIOR_SQUARED_ERROR) / greatest(count - 2, lit(1))
    trend_variance = 1 / (sum_xx / dispersion + PRIOR_TREND_DEVIATION**-2)
    return weighted_history.groupBy("country_name", "level", "centre").agg(
        count.cast("int").alias("years_observed"),
        (sum_xy / dispersion * trend_variance).alias("trend"),
        trend_variance.alias("trend_variance"),
        (dispersion * (avg(1 / weight) + 1 / F.sum(weight))).alias("noise"),
    )


def project_rates(history: DataFrame, years_ahead: int, confidence: float) -> DataFrame:
    """Forecast deaths per 100,000 women for ``years_ahead`` years after the latest year across all countries.

    ``low`` and ``high`` bound the prediction interval, which accounts for uncertainty in the level
    and trend as well as single-year noise.
    """
    last_year = history.select(F.max("year")).scalar()
    trends = fit_trends(history).withColumn(
        "years", sequence(last_year + 1, last_year + years_ahead)
    )
    year_offset = col("year") - col("centre")
    death_rate = 100_000 * exp(col("level") + col("trend") * year_offset)
    std_error = sqrt(col("noise") + col("trend_variance") * year_offset**2)
    margin = exp(NormalDist().inv_cdf((1 + confidence) / 2) * std_error)
    return trends.withColumn("year", explode("years")).select(
        "country_name",
        "year",
        death_rate.alias("death_rate"),
        (death_rate / margin).alias("low"),
        (death_rate * margin).alias("high"),
        expm1("trend").alias("yearly_change"),
        "years_observed",
    )


def forecast_death_rates(
    spark: SparkSession, data_dir: str, years_ahead: int = 3, confidence: float = 0.95
) -> DataFrame:
    """Forecast each country's deaths per 100,000 women, with a prediction interval (95% by default)."""
    history = ScratchSpace(spark).keep(
        yearly_deaths(read_stored_star(spark, data_dir, "country_id"))
    )
    return project_rates(history, years_ahead, confidence)
