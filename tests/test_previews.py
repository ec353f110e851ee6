"""Check that approximate jobs match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starloom.operators import estimates
from starloom.operators.sampling import stratified_sample
from starloom.plans import previews
from starloom.schemas import DIMENSION_KEYS, FLAT_COLUMNS
from tests.compare import fetch_sql_rows


def test_dimension_cardinality_estimates_are_within_tolerance(spark, on_every_input):
    def check(data_dir):
        actual = {
            row[:3]: row[3:]
            for row in previews.dimension_sizes(spark, data_dir).collect()
        }
        for name, columns in previews.DIMENSION_COLUMNS.items():
            exact_sql = f"""SELECT grouping(region) = 1, region, count(*), count(DISTINCT ({", ".join(columns)}))
                        FROM health_stats GROUP BY ROLLUP (region)"""
            for is_total, region, row_count, distinct_count in fetch_sql_rows(
                data_dir, exact_sql
            ):
                assert actual.pop((name, is_total, region)) == (
                    row_count,
                    pytest.approx(distinct_count, rel=0.05, abs=2),
                )
        assert not actual

    on_every_input(check)


def test_band_quantiles_are_within_rank_tolerance(spark, on_every_input):
    def check(data_dir):
        actual = previews.band_quantiles(spark, data_dir).collect()
        assert len({row[:2] for row in actual}) == len(actual) == 25
        for column, percent, count, quantile in actual:
            values = sorted(
                v
                for (v,) in fetch_sql_rows(
                    data_dir, f"SELECT {column} FROM health_stats"
                )
                if v is not None
            )
            assert count == len(values)
            assert (quantile is None) == (count == 0)
            if values:
                min_rank = bisect_left(values, quantile) + 1
                max_rank = bisect_right(values, quantile)
                tol = count / 1000 + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tol <= percent * count / 100 <= max_rank + tol
                )

    on_every_input(check)


def test_frequent_key_estimates_are_within_tolerance(spark, on_every_input):
    def check(data_dir):
        actual = previews.common_keys(spark, data_dir).collect()
        for key in DIMENSION_KEYS:
            counts = Counter(
                value
                for (value,) in fetch_sql_rows(
                    data_dir, f"SELECT {key} FROM stored_facts"
                )
            )
            row_count = counts.total()
            del counts[None]
            estimated_counts = {
                value: estimate for column, value, estimate in actual if column == key
            }
            assert {
                value for value, count in counts.items() if count >= 0.01 * row_count
            } <= set(estimated_counts)
            assert all(
                counts[value] >= 0.005 * row_count >= abs(counts[value] - n)
                for value, n in estimated_counts.items()
            )

    on_every_input(check)


def test_sketches_stay_within_error_bounds_on_high_cardinality_input(spark):
    row_count = 1_000_000
    df = spark.range(row_count, numPartitions=16).selectExpr(
        "id", "IF(id % 50 = 0, -1, id) AS key", "0 AS zero"
    )
    for row in estimates.estimate_quantiles(df, ["id"], [10, 50, 90]).collect():
        assert row.quantile == pytest.approx(
            row.percent * row_count / 100, abs=row_count / 1000
        )
    (heavy_hitter,) = estimates.common_values(df, ["key"], 0.0075).collect()
    assert (heavy_hitter.value, heavy_hitter.estimate) == (
        -1,
        pytest.approx(row_count / 50, abs=row_count / 400),
    )
    for row in estimates.estimate_distinct_counts(
        df, "zero", {"ids": ["id"]}
    ).collect():
        assert row.estimate == pytest.approx(row_count, rel=0.03)


def test_sampled_survival_means_are_within_sampling_error(spark, larger_dir, warehouse):
    actual = {
        row[:2]: row[2:]
        for row in previews.sampled_survival(
            spark, larger_dir, warehouse.root
        ).collect()
    }
    exact_sql = """SELECT region, hdi_category, count(*), avg(survival_rate), stddev_pop(survival_rate)
               FROM health_stats WHERE survival_rate IS NOT NULL GROUP BY ALL"""
    for region, category, row_count, mean, stddev in fetch_sql_rows(
        larger_dir, exact_sql
    ):
        tol = 5 * stddev / math.sqrt(500) if row_count > 500 else 1e-9
        assert actual.pop((region, category)) == (
            row_count,
            min(row_count, 500),
            pytest.approx(mean, abs=tol),
        )
    assert not actual
    sample_counts = Counter(
        map(
            tuple,
            warehouse.table(previews.SURVIVAL_SAMPLE).select(*FLAT_COLUMNS).collect(),
        )
    )
    assert sample_counts <= Counter(fetch_sql_rows(larger_dir, "FROM health_stats"))


def test_stratified_sample_is_uniform_across_partitions(spark, scratch):
    df = spark.range(200_000, numPartitions=4).selectExpr(
        "id", "string(NULL) AS stratum"
    )
    ids = [
        row.id for row in stratified_sample(df, ["stratum"], 2000, 1, scratch).collect()
    ]
    assert len(set(ids)) == len(ids) == 2000
    assert Counter(value // 25_000 for value in ids) == pytest.approx(
        dict.fromkeys(range(8), 250), abs=60
    )
