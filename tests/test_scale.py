"""Tests that query plans scale to large and skewed tables."""

import re
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from starloom.operators import lookups
from starloom.operators.dimensions import extract_members
from starloom.operators.facts import join_dimensions
from starloom.operators.joins import join_null_safe
from starloom.operators.keys import add_line_index, number_rows
from starloom.operators.lookups import join_lookup
from starloom.operators.summaries import aggregate_staged, summarise
from starloom.plans import analyses, marts, reports
from starloom.schemas import IMPORT_LINES, STAR_V1, STAR_V2, Field, Table
from starloom.sources import flat_csv
from starloom.sources.inputs import read_staged, read_stored_star, read_table
from tests.compare import assert_rows_equal, assert_sequential


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_with_half_of_rows_is_distributed_across_tasks(spark, scratch, hot_key):
    skewed_df = spark.range(64_000, numPartitions=16).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS key"
    )
    joined_df = join_lookup(
        skewed_df, scratch.keep(spark.range(64_000).toDF("key")), ["key"], "left"
    )
    rows_per_task = dict(joined_df.groupBy(spark_partition_id()).count().collect())
    assert sum(rows_per_task.values()) == 64_000
    assert max(rows_per_task.values()) < 64_000 * 0.3


@pytest.mark.usefixtures("like_a_cluster")
def test_hot_key_under_one_percent_of_rows_is_distributed_with_many_partitions(
    spark, scratch, configure
):
    lookup_df = scratch.keep(spark.range(10).toDF("key"))
    configure("spark.sql.shuffle.partitions", "1000")
    skewed_df = spark.range(500_000, numPartitions=16).selectExpr(
        "IF(id % 125 = 0, 7, id) AS key"
    )
    partition_ids = (
        join_lookup(skewed_df, lookup_df, ["key"], "left")
        .select(spark_partition_id().alias("task"))
        .toArrow()["task"]
    )
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < 3 * 500


@pytest.mark.usefixtures("like_a_cluster")
def test_hot_keys_for_all_dimensions_are_detected_in_one_pass(
    spark, sample_dir, monkeypatch
):
    common_values_spy = Mock(wraps=lookups.common_values)
    monkeypatch.setattr(lookups, "common_values", common_values_spy)
    join_dimensions(read_stored_star(spark, sample_dir))
    assert common_values_spy.call_count == 1


def test_drill_through_filters_facts_before_shuffle(
    spark, sample_dir, scratch, configure, plan_of
):
    star = read_stored_star(spark, sample_dir, "country_id")
    star.members["factor_id"] = scratch.keep(
        spark.range(100_000).selectExpr("id AS factor_id", "id AS obesity_rate")
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    facts_df = spark.range(1_000_000).selectExpr(
        "id % 200 AS country_id", "id AS factor_id"
    )
    plan = plan_of(
        reports.filter_facts_by_cell(
            star._replace(facts=facts_df),
            {"region": "Europe", "obesity_category": "Alta"},
        )
    )
    assert plan.index("Exchange hashpartitioning(factor_id") < plan.index(
        "BroadcastHashJoin [country_id"
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(spark, scratch, how, null_safe):
    skewed_df = spark.range(400, numPartitions=5).selectExpr(
        "id", "int(array(1, 2, NULL, id)[id % 4]) AS key"
    )
    lookup_rows = [(1, "a"), (1, "b"), (None, "c"), (7, "d"), (2**40, "e")]
    lookup_df = scratch.keep(
        spark.createDataFrame(lookup_rows, "key bigint, name string")
    )
    expected_df = (
        join_null_safe(skewed_df, lookup_df, ["key"], how)
        if null_safe
        else skewed_df.join(lookup_df, "key", how)
    )
    assert_rows_equal(
        join_lookup(skewed_df, lookup_df, ["key"], how, null_safe=null_safe),
        expected_df.collect(),
    )


@pytest.mark.parametrize(
    ("threshold", "join"),
    [
        ("10485760b", "BroadcastHash"),
        ("1MB", "BroadcastHash"),
        ("1k", "ShuffledHash"),
        ("9", "SortMerge"),
    ],
)
def test_join_strategy_depends_on_lookup_size(
    spark, scratch, configure, plan_of, threshold, join
):
    lookup_df = scratch.keep(spark.range(1000))
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert f"{join}Join" in plan_of(
        join_lookup(spark.range(100_000), lookup_df, ["id"], "left")
    )


def test_ids_and_counts_are_correct_after_task_retries(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up task failure")

    table = Table(
        "retried", (Field("serial", "bigint"), Field("id", "bigint")), key="serial"
    )
    published_df = warehouse.publish(
        table,
        spark.range(300, numPartitions=3).mapInArrow(
            fail_on_first_attempt, "id bigint"
        ),
    )
    assert_rows_equal(published_df, enumerate(range(300), start=1))


@pytest.mark.usefixtures("like_a_cluster")
def test_numbered_rows_are_shuffled_once_and_written_once(
    spark, warehouse, monkeypatch
):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    write_spy = Mock(wraps=DataFrameWriter.parquet)
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args, **kwargs: write_spy(*args, **kwargs)
    )
    table = Table(
        "numbered", (Field("serial", "bigint"), Field("id", "bigint")), key="serial"
    )
    assert_sequential(
        warehouse.publish(
            table,
            spark.range(300).mapInArrow(count_rows, "id bigint").repartition("id"),
        ),
        "serial",
    )
    assert (rows_computed.value, write_spy.call_count) == (300, 1)


def test_add_line_index_uses_one_shuffle_and_one_sort(spark, scratch, plan_of):
    lines_df = (
        spark.range(500)
        .selectExpr("id DIV 170 AS file_id", "id % 170 * 3 - 9 AS line_no", "id")
        .repartition(3)
    )
    indexed_df = add_line_index(lines_df, "row_index", scratch, min_task_rows=64)
    assert re.findall(r"- (Exchange|Sort) ", plan_of(indexed_df)) == [
        "Sort",
        "Exchange",
    ]
    assert indexed_df.collect() == [(i, i) for i in range(500)]


def test_number_rows_uses_no_shuffle_or_window(spark, scratch, plan_of):
    plan = plan_of(number_rows(spark.range(100, numPartitions=4), "serial", scratch))
    assert not re.search("Exchange|Window|from_json", plan)


def test_csv_parsing_codegen_stays_under_jit_method_size_limit(
    spark, sample_dir, plan_of
):
    generated_code = plan_of(
        flat_csv.parse_valid_records(read_table(spark, sample_dir, IMPORT_LINES)),
        "codegen",
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_cube_aggregates_before_expand_and_prunes_columns(
    spark, sample_dir, scratch, plan_of
):
    mart = marts.RISK_FACTORS_CUBE
    plan = plan_of(
        summarise(
            aggregate_staged(read_staged(spark, sample_dir), STAR_V1, mart, scratch),
            mart,
        )
    )
    assert "HashAggregate" in plan[plan.index("Expand") : plan.index("FileScan")]
    assert "IsNotNull(obesity_rate)" in plan
    assert "population" not in plan


def test_country_members_are_deduplicated_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        extract_members(read_staged(spark, sample_dir), STAR_V2.dimension("country_id"))
    )
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_top_countries_applies_group_limit_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(analyses.top_countries_by_region(spark, sample_dir)),
    )


def test_report_filters_are_pushed_down_to_scans(spark, sample_dir, plan_of):
    assert "In(year, [2022,2023])" in plan_of(
        reports.rollup_for_years(spark, sample_dir)
    )
    assert "(region,Europe)" in plan_of(reports.drill_through(spark, sample_dir))
