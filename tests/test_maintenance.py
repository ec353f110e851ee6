"""Check that warehouse maintenance jobs preserve unaffected data and are safe to rerun."""

import pytest

from starloom.operators.constraints import ConstraintViolation
from starloom.operators.facts import join_dimensions
from starloom.plans import (
    incremental,
    integrity,
    maintenance,
    marts,
    star,
    upkeep,
    upkeep_sql,
)
from starloom.plans.revised_tables import UpsertTable
from starloom.schemas import DIMENSION_KEYS, FACT, STAR_V1, STAR_V2
from starloom.sources.inputs import read_staged, read_stored_star
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import append_input_file, report, make_revision, write_tables


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (maintenance.append_healthcare_members, "dim_healthcare"),
        (maintenance.upsert_countries, "dim_country"),
        (maintenance.merge_revisions, "fact_measures_base"),
        (incremental.refresh_mortality_rollup, "live_mortality_rollup"),
    ],
)
def test_job_is_idempotent(spark, awkward_dir, warehouse, job, table):
    job(spark, awkward_dir, warehouse.root)
    first_run_rows = warehouse.table(table).collect()
    job(spark, awkward_dir, warehouse.root)
    assert_rows_equal(warehouse.table(table), first_run_rows)


def test_append_year_preserves_existing_rows_and_links_new_facts_to_dimensions(
    spark, awkward_dir, warehouse
):
    maintenance.append_year(spark, awkward_dir, warehouse.root)
    before = read_stored_star(spark, awkward_dir)
    after = warehouse.snapshot().star(STAR_V1)
    other_year_dfs = [
        join_dimensions(frames, "left").filter("year IS DISTINCT FROM 2023")
        for frames in (before, after)
    ]
    # The left join also verifies that no new dimension member reuses an orphaned fact's foreign key.
    assert_rows_equal(other_year_dfs[1], other_year_dfs[0].collect())
    for key, dim_df in before.members.items():
        assert dim_df.exceptAll(after.members[key]).isEmpty()
    staged_df = read_staged(spark, awkward_dir).dropna(subset=STAR_V1.match_columns)
    new_facts_df = join_dimensions(after).filter("year = 2023")
    assert_rows_equal(new_facts_df.select(staged_df.columns), staged_df.collect())
    assert (
        new_facts_df.select("fact_id").subtract(before.facts.select("fact_id")).count()
        == staged_df.count()
    )


def test_load_year_preserves_table_definitions_of_newly_built_star(
    spark, tmp_path, warehouse
):
    staged_df = read_staged(
        spark,
        write_tables(tmp_path / "data", health_stats=[report(), report(country=None)]),
    )
    star.load_star(warehouse, staged_df, STAR_V2, set_aside=True)
    maintenance.load_year(warehouse, staged_df, 2024)
    assert_rows_equal(
        warehouse.table(FACT.name).select("fact_id", "country_id", "year"),
        [(1, 1, 2023), (2, 1, 2024)],
    )
    assert all(
        warehouse.snapshot().declaration(table.name) == table
        for table in STAR_V2.tables
    )


def test_load_year_refreshes_only_existing_marts(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path / "data", health_stats=[report()])
    star.load_star_v1(spark, data_dir, warehouse.root)
    marts.overview(spark, data_dir, warehouse.root)
    maintenance.load_year(warehouse, read_staged(spark, data_dir), 2024)
    assert_rows_equal(
        warehouse.table(marts.OVERVIEW.name).select("countries"), [(2,)] * 4
    )
    assert marts.MORTALITY_ROLLUP.name not in warehouse.snapshot()


def test_deduplicating_dimensions_preserves_joined_fact_values(
    spark, awkward_dir, warehouse
):
    maintenance.merge_duplicate_members(spark, awkward_dir, warehouse.root)
    merged_star = warehouse.snapshot().star(STAR_V1)
    after_df = join_dimensions(merged_star, "left")
    before_df = join_dimensions(read_stored_star(spark, awkward_dir), "left")
    assert_rows_equal(
        after_df.drop(*DIMENSION_KEYS), before_df.drop(*DIMENSION_KEYS).collect()
    )
    assert all(
        dim_df.count() == dim_df.drop(key).distinct().count()
        for key, dim_df in merged_star.members.items()
    )


def test_placeholder_members_resolve_orphaned_foreign_keys(
    spark, awkward_dir, warehouse
):
    assert (
        maintenance.add_placeholder_members(spark, awkward_dir, warehouse.root).count()
        == 4
    )
    assert maintenance.add_placeholder_members(
        spark, awkward_dir, warehouse.root
    ).isEmpty()
    assert_rows_equal(
        warehouse.table("dim_demographics").filter("demo_id = 21"), [(21, None, None)]
    )


def test_incremental_refresh_retracts_stored_fact_only_once(spark, tmp_path, warehouse):
    stored_facts = [
        report(fact_id=1, country_id=1),
        report(fact_id=2, country_id=1, breast_cancer_cases=None),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        stored_facts=stored_facts,
        stored_country=[report(country_id=1)],
    )
    for revision, expected in (
        (make_revision(1, 1, region="Asia"), [("Europe", 1, None), ("Asia", 1, 10)]),
        (make_revision(2, 1, withdrawn=True), [("Europe", 1, None)]),
    ):
        append_input_file(tmp_path / "data", "stat_revisions", [revision])
        refreshed_df = incremental.refresh_mortality_rollup(
            spark, data_dir, warehouse.root
        )
        assert_rows_equal(
            refreshed_df.filter("level = 1").select(
                "region", "countries", "total_cases"
            ),
            expected,
        )


@pytest.fixture
def flawed_dir(tmp_path):
    """Write four stored facts: one valid, and one each with a duplicate member, an orphaned key and a null key."""
    ids = dict.fromkeys(DIMENSION_KEYS, 1)
    overrides = [{}, {"country_id": 2}, {"factor_id": 9}, {"healthcare_id": None}]
    return write_tables(
        tmp_path / "data",
        stored_facts=[
            report(fact_id=i, year=2020, **ids | override)
            for i, override in enumerate(overrides, start=1)
        ],
        stored_country=[report(country_id=i, country_name="Arland") for i in (1, 2)],
        **{
            name: [report(**ids)]
            for name in ("stored_demographics", "stored_factors", "stored_healthcare")
        },
        health_stats=[report(), report(country="Belvia", obesity_rate="1")],
    )


def test_mart_rows_are_independent_of_other_published_marts(
    spark, flawed_dir, warehouse
):
    stored_star = read_stored_star(spark, flawed_dir)
    with warehouse.load() as combined_load:
        marts.write_marts(combined_load, stored_star, marts.MARTS_V1)
    assert_rows_equal(
        combined_load.table(marts.COVERAGE),
        [(m.name, n, 10 * n) for m, n in zip(marts.MARTS_V1, [4, 3, 3, 4])],
    )
    for mart in marts.MARTS_V1[:3]:
        with warehouse.load(rebuild=True) as single_mart_load:
            marts.write_marts(single_mart_load, stored_star, [mart])
        assert_rows_equal(
            single_mart_load.table(mart.name), combined_load.table(mart.name).collect()
        )


def test_sequential_jobs_share_warehouse_state(spark, flawed_dir, warehouse):
    upkeep.yearly_cycle(spark, flawed_dir, warehouse.root)
    maintenance.merge_duplicate_members(spark, flawed_dir, warehouse.root)
    statistics_df = integrity.table_statistics(spark, flawed_dir, warehouse.root)
    facts = (
        warehouse.table(FACT.name)
        .select("fact_id", "country_id", "factor_id")
        .orderBy("fact_id")
        .collect()
    )
    assert facts[:4] == [(1, 1, 1), (2, 1, 1), (3, 1, 9), (4, 1, 1)]
    assert sorted(fact[1:] for fact in facts[4:]) == [(1, 1), (2, 10)]
    assert_rows_equal(
        warehouse.table("dim_health_factors").select("factor_id"), [(1,), (9,), (10,)]
    )
    assert (
        warehouse.table(marts.RISK_FACTORS_CUBE.name)
        .selectExpr("max(countries)")
        .first()[0]
        == 6
    )
    assert statistics_df.filter("column_name = 'fact_id'").first().distinct_count == 6


def test_rejects_reassigning_dimension_keys_referenced_by_facts(
    spark, flawed_dir, warehouse, tmp_path
):
    star.load_star_v1(spark, flawed_dir, warehouse.root)
    with pytest.raises(ConstraintViolation, match="dim_country is in use"):
        star.countries(spark, flawed_dir, warehouse.root)
    star.countries(spark, flawed_dir, str(tmp_path / "other"))
    with pytest.raises(ConstraintViolation, match="dim_country lacks members"):
        maintenance.append_year(spark, flawed_dir, str(tmp_path / "other"))


def test_apply_revisions_updates_only_revised_facts(spark, on_every_input):
    def check(data_dir):
        facts_df = upkeep.apply_revisions(spark, data_dir)
        stored_df = read_stored_star(spark, data_dir).facts
        assert_matches_sql(
            facts_df.drop(*DIMENSION_KEYS), data_dir, upkeep_sql.REVISED_FACTS
        )
        assert (
            facts_df.filter("NOT revised")
            .select(stored_df.columns)
            .exceptAll(stored_df)
            .isEmpty()
        )

    on_every_input(check)


def test_revision_is_applied_once_and_rewrites_only_affected_year_partitions(
    spark, flawed_dir, tmp_path, warehouse
):
    original_folders = (
        star.get_or_bootstrap_warehouse(spark, flawed_dir, warehouse.root)
        .snapshot()
        .folders(FACT.name)
    )
    append_input_file(
        tmp_path / "data",
        "stat_revisions",
        [make_revision(2, 7, day=2, obesity_rate="3")],
    )
    revised_df = upkeep.apply_revisions(spark, flawed_dir, warehouse.root).filter(
        "revised"
    )
    assert_rows_equal(revised_df.select("fact_id", *DIMENSION_KEYS), [(7, 1, 1, 10, 1)])
    revised_snapshot = warehouse.snapshot()
    assert set(original_folders) < set(revised_snapshot.folders(FACT.name))
    append_input_file(
        tmp_path / "data",
        "stat_revisions",
        [make_revision(1, 7, day=1, withdrawn=True)],
    )
    upkeep.apply_revisions(spark, flawed_dir, warehouse.root)
    assert warehouse.snapshot().version == revised_snapshot.version


def test_upsert_writes_scale_with_batch_size_for_scattered_keys(spark, warehouse):
    table = UpsertTable("reports", ["year"])

    def upsert_and_count_written(ids_df, year):
        columns = (
            "id AS fact_id",
            "localtimestamp() AS issued_at",
            f"{year} AS revision_id",
            "id = 0 AS withdrawn",
        )
        with warehouse.load() as load:
            table.ensure(
                load,
                spark.range(1000).selectExpr("id << 20 AS fact_id", "2020 AS year"),
            )
            table.apply(
                load,
                ids_df.selectExpr("id << 20 AS id").selectExpr(
                    *columns, f"{year} AS year"
                ),
            )
        return spark.read.parquet(f"{warehouse.root}/reports_*/*").count()

    assert upsert_and_count_written(spark.range(0, 1000, 50), 2021) == 1000 + 20
    assert upsert_and_count_written(spark.range(0, 1000, 100), 2022) == 1000 + 20 + 10
    assert_rows_equal(
        table.read(warehouse.snapshot()).groupBy("year").count(),
        [(2020, 980), (2021, 10), (2022, 9)],
    )
    upsert_and_count_written(spark.range(1, 1000, 2), 2023)
    assert warehouse.snapshot().folders(table.changes.name) == []
    expected = [(2020, 480), (2021, 10), (2022, 9), (2023, 500)]
    assert_rows_equal(
        table.read(warehouse.snapshot()).groupBy("year").count(), expected
    )
