"""Tests for the outputs that each load job writes in addition to the table it returns."""

from decimal import Decimal

import pytest

from starloom.operators.constraints import ConstraintViolation
from starloom.plans import builds, exports, ingest, marts, marts_sql, star
from starloom.schemas import FACT, STAR_V2
from starloom.sources.inputs import read_staged
from tests.compare import assert_matches_sql, assert_rows_equal, assert_sequential
from tests.tables import (
    FLAT_HEADER,
    make_edge_case_tables,
    csv_line,
    make_line_rows,
    report,
    write_tables,
)

STATEMENTS = {
    "mv_mortality_rollup": marts_sql.MORTALITY_ROLLUP,
    "mv_risk_factors_cube": marts_sql.RISK_FACTORS_CUBE,
    "mv_healthcare_analysis": marts_sql.HEALTHCARE_ANALYSIS,
    "mv_age_survival_analysis": marts_sql.AGE_SURVIVAL_ANALYSIS,
    "mv_mortality_analysis": marts_sql.MORTALITY_ANALYSIS,
    "mv_risk_factor_analysis": marts_sql.RISK_FACTOR_ANALYSIS,
    "mv_bc_overview": marts_sql.OVERVIEW,
}


def test_each_build_replaces_previous_version_and_publishes_all_marts(
    spark, tmp_path, warehouse
):
    reports = [
        row
        for row in make_edge_case_tables()["health_stats"]
        if row.get("country") is not None
    ]
    line_rows = make_line_rows(
        [FLAT_HEADER, *map(csv_line, reports)],
        [FLAT_HEADER, csv_line(report()), "made-up broken line"],
    )
    data_dir = write_tables(
        tmp_path / "data", parts=2, health_stats=reports, import_lines=line_rows
    )
    for job, design in (
        (builds.build_v1, builds.VERSION_1),
        (builds.build_v2, builds.VERSION_2),
    ):
        job(spark, data_dir, warehouse.root)
        snapshot = warehouse.snapshot()
        assert set(snapshot.table_names) & set(STATEMENTS) == {
            mart.name for mart in design.marts
        }
        for mart in design.marts:
            assert_matches_sql(
                snapshot.table(mart.name), data_dir, STATEMENTS[mart.name]
            )
        for table in design.star.tables:
            assert snapshot.declaration(table.name) == table
            assert_sequential(snapshot.table(table.name), table.key)
        assert_rows_equal(
            snapshot.table("rejected_files").select("file_id", "first_invalid_line"),
            [(2, 3)],
        )
    year_stats_df = (
        snapshot.table("table_statistics")
        .filter("column_name = 'year'")
        .select("row_count", "min_value", "max_value")
    )
    assert_rows_equal(
        year_stats_df,
        [(snapshot.table(FACT.name).count(), Decimal(2023), Decimal(2023))],
    )


def test_joins_fan_out_on_dimension_attributes_in_v1_and_shared_keys_in_v2(
    spark, tmp_path
):
    reports = [
        report(population=1),
        report(population=2, region=None, alcohol_consumption="6"),
        report(population=3, access_to_care=None),
    ]
    data_dir = write_tables(tmp_path, health_stats=reports)
    v1_counts_df = (
        star.load_star_v1(spark, data_dir).groupBy("population", "region").count()
    )
    assert_rows_equal(
        v1_counts_df, [(1, "Europe", 1), (1, None, 1), (2, "Europe", 1), (2, None, 1)]
    )
    v2_counts_df = (
        star.load_star_v2(spark, data_dir).groupBy("population", "region").count()
    )
    assert_rows_equal(v2_counts_df, [(1, None, 4), (2, None, 4), (3, None, 4)])


def test_null_country_fails_v2_load_unless_quarantined(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data", health_stats=[report(), report(country=None, population=7)]
    )
    with pytest.raises(ConstraintViolation, match="dim_country.country_name is null"):
        star.load_star(warehouse, read_staged(spark, data_dir), STAR_V2)
    assert warehouse.snapshot().version == 0
    assert star.load_star_v2(spark, data_dir, warehouse.root).count() == 1
    assert_rows_equal(
        warehouse.table("dim_country_set_aside").select("population"), [(7,)]
    )


def test_aborted_load_leaves_uncommitted_directories_invisible_to_readers(
    spark, tmp_path, warehouse
):
    staged_df = read_staged(
        spark, write_tables(tmp_path / "data", health_stats=[report()])
    )
    star.load_star(warehouse, staged_df, STAR_V2, stop_before_facts=True)
    assert warehouse.snapshot().table_names == []
    assert len(warehouse.unused_folders()) == 4


def test_all_v1_marts_can_be_derived_from_base_summary(spark, awkward_dir):
    summary_df = marts.base_summary(spark, awkward_dir)
    for mart in marts.MARTS_V1:
        assert_matches_sql(
            marts.build_from_base_summary(summary_df, mart),
            awkward_dir,
            STATEMENTS[mart.name],
        )


def test_region_star_records_quarantine_reasons(spark, tmp_path, warehouse):
    double_columns = [
        "urbanization_rate",
        "gdp_per_capita",
        "access_to_care",
        "healthcare_expenditure",
        "survival_rate",
    ]
    valid_row = report(line_no=1, region=None, **dict.fromkeys(double_columns, 1.0))
    invalid_row = valid_row | {
        "line_no": 2,
        "education_level": "x" * 256,
        "survival_rate": float("nan"),
    }
    loaded_df = exports.region_star(
        spark,
        write_tables(tmp_path / "data", clean_stats=[valid_row, invalid_row]),
        warehouse.root,
    )
    assert_rows_equal(loaded_df.select("fact_id", "region"), [(1, "0")])
    assert_rows_equal(
        warehouse.table(exports.REGION_STAR_QUARANTINE).select(
            "line_no", "broken_rules"
        ),
        [
            (
                2,
                "dim_person.education_level is longer than 255,dim_population.survival_rate is null",
            )
        ],
    )


def test_invalid_export_files_are_reported_with_error_messages(
    spark, awkward_dir, warehouse
):
    ingest.read_by_name(spark, awkward_dir, warehouse.root)
    errors = dict(
        warehouse.table(ingest.EXPORT_FILES)
        .select("file_id", "fault")
        .dropna()
        .collect()
    )
    assert errors.pop(5).startswith("the header lacks REGION, URBANIZATION_RATE")
    assert errors == {
        6: "a line has more fields than the header",
        7: "line 2 is malformed",
    }
