"""Tests for country name matching. The countries and their misspellings are synthetic."""

from starloom.plans import country_names
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.tables import report, write_tables


def test_matches_name_variants_without_false_positives(spark, tmp_path):
    def make_reports(name, urbanization_rate, count=1, **overrides):
        return [
            report(country=name, urbanization_rate=urbanization_rate, **overrides)
        ] * count

    reports = [
        *make_reports("São Arland", 10, count=9),
        *make_reports(" SAO-ARLAND", 99),
        *make_reports("São Alrand", 10, count=2, gdp_per_capita=7),
        *make_reports("sao alrand", 98),
        *make_reports("Republic of Belvia", 20, count=3),
        *make_reports("Belvia, Rep.", 21),
        *make_reports("Belvio", 22),
        *make_reports("North Belvia", 23),
        *make_reports("Newland", 30),
        *make_reports("Twinland", 20),
        *make_reports(None, 10),
        *make_reports("United Coral Isles", 50, count=20),
        *make_reports("U.C.I.", 50),
        *make_reports("Upper Vale", 50),
        # One mislabelled report whose attributes match a stored country that no longer appears in the input.
        *make_reports("United Coral Isles", 40),
    ]
    stored_countries = [
        report(country_id=1, country_name="São Arland", urbanization_rate=10),
        report(country_id=2, country_name="Oldmark", urbanization_rate=30),
        report(country_id=3, country_name="Gone", urbanization_rate=40),
    ]
    matched_df = country_names.match_names(
        spark,
        write_tables(tmp_path, health_stats=reports, stored_country=stored_countries),
    )
    assert_rows_equal(
        matched_df,
        [
            ("São Arland", 9, "São Arland", None, 1),
            (" SAO-ARLAND", 1, "São Arland", "spelling", 1),
            ("São Alrand", 2, "São Arland", "typo", 1),
            ("sao alrand", 1, "São Arland", "spelling", 1),
            ("Republic of Belvia", 3, "Republic of Belvia", None, None),
            ("Belvia, Rep.", 1, "Republic of Belvia", "title", None),
            ("Belvio", 1, "Belvio", None, None),
            ("North Belvia", 1, "North Belvia", None, None),
            ("Newland", 1, "Newland", None, 2),
            ("Oldmark", 0, "Newland", "renamed", 2),
            ("Twinland", 1, "Twinland", None, None),
            ("Gone", 0, "Gone", None, 3),
            ("United Coral Isles", 21, "United Coral Isles", None, None),
            ("U.C.I.", 1, "United Coral Isles", "abbreviation", None),
            ("Upper Vale", 1, "Upper Vale", None, None),
        ],
    )


def test_matches_variants_with_many_attribute_sets_and_rejects_dissimilar_title_matches(
    spark, tmp_path
):
    reports = [
        report(country=name, gdp_per_capita=gdp)
        for name in ("Arland", "ARLAND")
        for gdp in range(1000, 1030)
    ]
    reports += [
        report(country="Arland"),
        report(country="Kingdom of Belvia", gdp_per_capita=100, urbanization_rate=10),
        report(
            country="Republic of Belvia", gdp_per_capita=90_000, urbanization_rate=80
        ),
        report(
            country="The Belvia Republic", gdp_per_capita=95_000, urbanization_rate=78
        ),
    ]
    matched_df = country_names.match_names(
        spark, write_tables(tmp_path, health_stats=reports)
    )
    expected = [("ARLAND", "Arland"), ("The Belvia Republic", "Republic of Belvia")]
    assert_rows_equal(
        matched_df.filter("evidence IS NOT NULL").select("country", "standard_name"),
        expected,
    )


def test_every_name_appears_once_and_maps_to_canonical_name(spark, on_every_input):
    def check(data_dir):
        rows = country_names.match_names(spark, data_dir).collect()
        names = fetch_sql_rows(
            data_dir,
            "SELECT country FROM health_stats UNION SELECT country_name FROM stored_country",
        )
        assert sorted(row.country for row in rows) == sorted(
            name for (name,) in names if name is not None
        )
        canonical_names = {row.country: row.standard_name for row in rows}
        assert all(canonical_names[name] == name for name in canonical_names.values())

    on_every_input(check)
