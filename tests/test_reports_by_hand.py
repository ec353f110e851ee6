"""Report tests with hand-computed expected results, covering ties, cutoff boundaries and missing years."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from starloom.plans import analyses, ingest, maintenance, reports
from tests.compare import assert_rows_equal
from tests.tables import make_line_rows, report, make_revision, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *args, **tables: job(
        spark, write_tables(tmp_path, **tables), *args
    )


def test_top_countries_includes_ties_at_last_rank(run):
    deaths = {"A": 4, "B": 2, "C": 2, "D": 0, None: 9}
    rows = [
        report(country=country, breast_cancer_deaths=count)
        for country, count in deaths.items()
    ]
    top_df = run(analyses.top_countries_by_region, 2, health_stats=rows)
    expected = [
        ("A", 1, Decimal(40), 0.5),
        ("B", 2, Decimal(20), 0.25),
        ("C", 2, Decimal(20), 0.25),
    ]
    assert_rows_equal(
        top_df.select("country", "place", "death_rate", "share_of_region"), expected
    )


def test_expected_deaths_use_mortality_rate_of_same_hdi_category(run):
    counts = [
        ("A", "High", 100, 30),
        ("B", "High", 100, 10),
        ("C", "Low", 100, 50),
        ("C", "Low", 1, 2),
    ]
    columns = "country", "hdi_category", "breast_cancer_cases", "breast_cancer_deaths"
    rows = [report(**dict(zip(columns, values))) for values in counts]
    stddev = math.sqrt(100 * 0.2 * 0.8)
    expected = [
        ("A", 100, 30, 20.0, 1.5, 10 / stddev),
        ("B", 100, 10, 20.0, 0.5, -10 / stddev),
        ("C", 100, 50, 50.0, 1.0, 0.0),
    ]
    assert_rows_equal(run(analyses.standardised_mortality, health_stats=rows), expected)


def test_iceberg_cube_includes_cell_at_exact_minimum_support(run):
    rows = [*[report()] * 397, *[report(country="Belvia")] * 2, report(country="Cor")]
    cube_df = run(analyses.iceberg_cube, health_stats=rows)
    assert_rows_equal(
        cube_df.groupBy("country").count(), [("Arland", 32), ("Belvia", 32), (None, 32)]
    )


def test_duplicate_files_require_same_records_on_same_lines(run):
    lines = make_line_rows(
        ["h", "a", "b"],
        ["other header", "a", "b"],
        ["h", "b", "a"],
        ["h"],
        ["h"],
        ["h", "a", "b"],
    )
    assert_rows_equal(
        run(ingest.resent_files, import_lines=lines), [(2, 1, 2), (6, 1, 2)]
    )


def test_country_history_adds_version_for_each_change_between_days(run):
    regions = [(1, "Asia"), (1, "Europe"), (2, "Europe"), (5, None), (9, "Europe")]
    revisions = [
        make_revision(i, i, day, region=region)
        for i, (day, region) in enumerate(regions)
    ]
    history_df = run(
        maintenance.country_history,
        stat_revisions=[
            *revisions,
            make_revision(9, 9, 3, region="Asia", withdrawn=True),
        ],
    )
    actual_df = history_df.selectExpr(
        "version", "region", "day(valid_from)", "day(valid_to)"
    )
    assert_rows_equal(
        actual_df, [(1, "Europe", 1, 5), (2, None, 5, 9), (3, "Europe", 9, None)]
    )


def test_totals_as_of_excludes_revisions_received_exactly_at_cutoff(run):
    cutoff = datetime(2024, 4, 1)
    as_of_dates = [date(2024, 4, 1), date(2024, 4, 2)]
    revisions = [
        make_revision(
            1,
            1,
            day=1,
            breast_cancer_cases=1,
            received_at=cutoff - timedelta(microseconds=1),
        ),
        make_revision(2, 1, day=2, breast_cancer_cases=20, received_at=cutoff),
        make_revision(3, 2, day=5, breast_cancer_cases=300),
        make_revision(4, 2, day=5, withdrawn=True, received_at=cutoff),
    ]
    totals_df = run(reports.totals_as_of, as_of_dates, stat_revisions=revisions)
    assert_rows_equal(
        totals_df.select("as_of", "reports", "total_cases"),
        [(as_of_dates[0], 2, 301), (as_of_dates[1], 1, 20)],
    )


def test_year_over_year_change_is_null_after_missing_year(run):
    cases = [(2018, 10), (2019, 3), (2019, 4), (2021, 50), (None, 9)]
    facts = [
        report(fact_id=1, country_id=1, year=year, breast_cancer_cases=count)
        for year, count in cases
    ]
    yearly_df = run(
        reports.year_over_year,
        stored_facts=facts,
        stored_country=[report(country_id=1, country_name="A")],
    )
    expected = [(2018, 10, None), (2019, 7, -3), (2021, 50, None)]
    assert_rows_equal(yearly_df.select("year", "total_cases", "cases_change"), expected)
