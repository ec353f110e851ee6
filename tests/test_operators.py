from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from starloom.operators import statistics
from starloom.operators.constraints import (
    ConstraintViolation,
    offending_keys,
    primary_key_report,
    verify_keys,
)
from starloom.operators.keys import number_rows
from starloom.operators.summaries import (
    FACT_COUNT,
    Mart,
    rollup,
    rounded_mean,
    aggregate_rows,
    aggregate_staged,
    summarise,
)
from starloom.schemas import STAR_V2, Field, StarFrames, Table
from starloom.sources.inputs import read_staged
from tests.compare import assert_rows_equal


@pytest.mark.parametrize("first_id", [0, 1, -7, 2**40])
def test_row_numbers_are_contiguous_with_empty_partitions(spark, scratch, first_id):
    values = [value for value in range(1000) if value // 100 in (2, 3, 7)]
    df = spark.range(1000, numPartitions=10).filter("id DIV 100 IN (2, 3, 7)")
    assert_rows_equal(
        number_rows(df, "serial", scratch, first_id), enumerate(values, start=first_id)
    )


@pytest.mark.parametrize(
    ("facts", "members", "breaches"),
    [
        ([(1, 1), (1, 1), (65, 1)], [1], {"fact_id is repeated": 1}),
        ([(None, 1)], [1, None, None], {"fact_id is null": 1, "demo_id is null": 2}),
        ([(1, -5)], [-5, -5, 63, 63], {"demo_id is repeated": 2}),
        ([(1, 65), (2, -63), (3, 65)], [1], {"demo_id has no member": 2}),
    ],
)
def test_detects_key_constraint_violations(spark, facts, members, breaches):
    with pytest.raises(ConstraintViolation) as exc_info:
        verify_keys(make_star_frames(spark, facts, members))
    assert exc_info.value.breaches == breaches


def test_null_foreign_keys_and_extreme_ids_are_valid(spark):
    ids = [-(2**63), -1, 0, 63, 64, 2**63 - 1]
    verify_keys(make_star_frames(spark, [*zip(ids, reversed(ids)), (5, None)], ids))


def make_star_frames(spark, fact_rows, member_ids):
    dim_df = spark.createDataFrame(
        [(member_id,) for member_id in member_ids], "demo_id bigint"
    )
    return StarFrames(
        spark.createDataFrame(fact_rows, "fact_id bigint, demo_id bigint"),
        {"demo_id": dim_df},
    )


def test_primary_key_report_distinguishes_exact_duplicates_from_conflicts(spark):
    table = Table(
        "pairs", (Field("id", "bigint"), Field("a", "int"), Field("b", "int")), key="id"
    )
    rows = [
        (1, None, 5),
        (1, None, 5),
        (1, None, 5),
        (2, None, 5),
        (2, 5, None),
        (3, 0, 0),
        (None, 1, 1),
        (None, 2, 2),
    ]
    tables = {table: spark.createDataFrame(rows, table.ddl)}
    assert_rows_equal(
        primary_key_report(tables, offending_keys(tables)),
        [("pairs", 8, 2, 2, 1, 3, False)],
    )


def test_mean_just_below_rounding_midpoint_rounds_down(spark):
    mart = Mart(
        "means",
        rollup("region"),
        {"facts": FACT_COUNT, "mean": rounded_mean("mortality")},
        with_level=True,
    )
    rate = when(col("id") < 1_499_999, Decimal("1.01")).otherwise(Decimal("1.00"))
    facts_df = spark.range(3_000_000).select(
        lit(None).cast("string").alias("region"), rate.alias("mortality_rate")
    )
    summary_df = summarise(aggregate_rows(facts_df, mart.grain, mart.quantities), mart)
    assert_rows_equal(
        summary_df,
        [(0, None, 3_000_000, Decimal("1.00")), (1, None, 3_000_000, Decimal("1.00"))],
    )


def test_aggregate_staged_rejects_mart_requiring_joined_dimension_attributes(
    spark, empty_dir, scratch
):
    mart = Mart("by_access", rollup("access_to_care"), {"facts": FACT_COUNT})
    with pytest.raises(ValueError, match="summarise the loaded star"):
        aggregate_staged(read_staged(spark, empty_dir), STAR_V2, mart, scratch)


def clip(spark, values, max_passes=20):
    df = spark.createDataFrame(
        [("all", Decimal(value)) for value in values], "name string, x decimal(5,2)"
    )
    return (
        statistics.clip_outliers(df, ["name"], "x", 3, max_passes)
        .select("kept", "passes", "highest")
        .first()
    )


def test_clipping_retains_value_at_exactly_three_standard_deviations(spark):
    assert clip(spark, ["0.1"] * 9 + ["0.7"]) == (10, 0, Decimal("0.7"))
    assert clip(spark, ["0.1"] * 10 + ["0.7"]) == (10, 1, Decimal("0.1"))


def test_clipping_stops_at_max_passes(spark):
    values = ["0"] * 30 + ["0.9", "9", "90", "900"]
    assert clip(spark, values) == (30, 4, Decimal(0))
    assert clip(spark, values, max_passes=2) == (32, 2, Decimal(9))


def test_correlation_handles_constant_near_constant_and_single_observation_columns(
    spark,
):
    rows = [(0.1, 1e8 + step, step or None, -float(step)) for step in (0, 0, 0, 1)]
    df = spark.createDataFrame(
        rows, "constant double, large double, lone int, y double"
    )
    correlations_df = statistics.compute_pairwise_correlations(
        df, ["constant", "large", "lone"], ["y"]
    )
    assert_rows_equal(
        correlations_df,
        [("constant", "y", 4, None), ("large", "y", 4, -1.0), ("lone", "y", 1, None)],
    )


def test_column_statistics_for_numeric_only_table(spark):
    statistics_df = statistics.compute_column_statistics({"ids": spark.range(3)})
    assert_rows_equal(
        statistics_df, [("ids", "id", 3, 0, 3, Decimal(0), Decimal(2), None)]
    )
