"""Check every job that can be expressed in SQL against its reference query on typical, edge-case and empty tables."""

import pytest

from starloom.plans import (
    analyses,
    analyses_sql,
    audits,
    audits_sql,
    builds,
    builds_sql,
    country_names,
    country_names_sql,
    drills,
    drills_sql,
    exports,
    exports_sql,
    incremental,
    incremental_sql,
    ingest,
    ingest_sql,
    integrity,
    integrity_sql,
    maintenance,
    maintenance_sql,
    marts,
    marts_sql,
    reports,
    reports_sql,
    star,
    star_sql,
    upkeep,
    upkeep_sql,
)
from starloom.streaming import deliveries, deliveries_sql, feed, feed_sql
from tests.compare import assert_matches_sql, assert_sequential

STATEMENTS = {
    analyses.corrected_mortality_rollup: analyses_sql.CORRECTED_MORTALITY_ROLLUP,
    analyses.top_countries_by_region: analyses_sql.TOP_COUNTRIES_BY_REGION,
    analyses.standardised_mortality: analyses_sql.STANDARDISED_MORTALITY,
    analyses.iceberg_cube: analyses_sql.ICEBERG_CUBE,
    analyses.survival_quartiles: analyses_sql.SURVIVAL_QUARTILES,
    analyses.factor_correlations: analyses_sql.FACTOR_CORRELATIONS,
    analyses.clipped_mortality: analyses_sql.CLIPPED_MORTALITY,
    audits.dropped_rows: audits_sql.DROPPED_ROWS,
    audits.fan_out_by_country: audits_sql.FAN_OUT_BY_COUNTRY,
    audits.country_conflicts: audits_sql.COUNTRY_CONFLICTS,
    audits.repeated_reports: audits_sql.REPEATED_REPORTS,
    audits.rate_consistency: audits_sql.RATE_CONSISTENCY,
    builds.build_v1: builds_sql.MORTALITY_MART_V1,
    builds.build_v2: builds_sql.MORTALITY_MART_V2,
    country_names.conform_names: country_names_sql.CONFORMED_NAMES,
    deliveries.ingest_lines: deliveries_sql.TOTALS_PER_FILE,
    drills.failed_load_drill: drills_sql.VISIBLE_ROWS_PER_ATTEMPT,
    drills.restart_drill: drills_sql.IDS_AFTER_RESTART,
    drills.reclaim_drill: drills_sql.ROWS_AFTER_RECLAIMING,
    drills.repeated_export_drill: drills_sql.REGIONS_PER_EXPORT,
    drills.repeated_year_drill: maintenance_sql.TOTALS_WITH_NEW_YEAR,
    exports.region_export: exports_sql.REGION_EXPORT,
    exports.person_frame: exports_sql.PERSON_FRAME,
    exports.region_frame: exports_sql.REGION_FRAME,
    exports.population_frame: exports_sql.POPULATION_FRAME,
    exports.region_code_usage: exports_sql.REGION_CODE_USAGE,
    feed.current_reports: feed_sql.CURRENT_REPORTS,
    feed.mortality_rollup: feed_sql.MORTALITY_ROLLUP,
    feed.look_up_keys: feed_sql.LINKED_REVISIONS,
    feed.daily_lateness: feed_sql.DAILY_LATENESS,
    incremental.refresh_mortality_rollup: incremental_sql.REFRESHED_ROLLUP,
    ingest.load_strictly: ingest_sql.STRICT_STAGING,
    ingest.load_realigned: ingest_sql.REALIGNED_STAGING,
    ingest.load_with_quarantine: ingest_sql.RECORDS_WITH_STATUS,
    ingest.file_verdicts: ingest_sql.FILE_VERDICTS,
    ingest.field_faults: ingest_sql.FIELD_FAULTS,
    ingest.header_drift: ingest_sql.HEADER_DRIFT,
    ingest.resent_files: ingest_sql.RESENT_FILES,
    ingest.read_by_name: ingest_sql.RECORDS_BY_NAME,
    ingest.infer_types: ingest_sql.INFERRED_TYPES,
    integrity.check_primary_keys: integrity_sql.PRIMARY_KEY_REPORT,
    integrity.check_foreign_keys: integrity_sql.DANGLING_IDS,
    integrity.check_not_null: integrity_sql.NOT_NULL_REPORT,
    integrity.table_statistics: integrity_sql.TABLE_STATISTICS,
    integrity.unused_members: integrity_sql.UNUSED_MEMBERS,
    maintenance.renumber_facts: maintenance_sql.RENUMBERED_FACTS,
    maintenance.append_healthcare_members: maintenance_sql.EXTENDED_HEALTHCARE,
    maintenance.upsert_countries: maintenance_sql.UPSERTED_COUNTRIES,
    maintenance.country_history: maintenance_sql.COUNTRY_HISTORY,
    maintenance.merge_duplicate_members: maintenance_sql.RETIRED_MEMBERS,
    maintenance.add_placeholder_members: maintenance_sql.PLACEHOLDER_MEMBERS,
    maintenance.merge_revisions: maintenance_sql.MERGED_MEASURES,
    marts.mortality_rollup: marts_sql.MORTALITY_ROLLUP,
    marts.risk_factors_cube: marts_sql.RISK_FACTORS_CUBE,
    marts.healthcare_analysis: marts_sql.HEALTHCARE_ANALYSIS,
    marts.age_survival_analysis: marts_sql.AGE_SURVIVAL_ANALYSIS,
    marts.mortality_analysis: marts_sql.MORTALITY_ANALYSIS,
    marts.risk_factor_analysis: marts_sql.RISK_FACTOR_ANALYSIS,
    marts.overview: marts_sql.OVERVIEW,
    marts.base_summary: marts_sql.BASE_SUMMARY,
    marts.banded_rows: marts_sql.BANDED_ROWS,
    reports.cube_with_levels: reports_sql.CUBE_WITH_LEVELS,
    reports.rollup_for_years: reports_sql.ROLLUP_FOR_YEARS,
    reports.flatten_star: reports_sql.FLAT_FACTS,
    reports.totals_as_of: reports_sql.TOTALS_AS_OF,
    reports.year_over_year: reports_sql.YEAR_OVER_YEAR,
    reports.survival_crosstab: reports_sql.SURVIVAL_CROSSTAB,
    reports.drill_through: reports_sql.FACTS_IN_CELL,
    star.load_into_catalog: star_sql.TABLE_SIZES_V2,
    star.country_descriptions: star_sql.COUNTRY_DESCRIPTIONS,
    star.countries: star_sql.COUNTRIES,
    star.demographics: star_sql.DEMOGRAPHIC_MEMBERS,
    star.health_factors: star_sql.FACTOR_MEMBERS,
    star.healthcare: star_sql.HEALTHCARE_MEMBERS,
    upkeep.yearly_cycle: upkeep_sql.SIZES_PER_STAGE,
}

# Jobs that assign surrogate keys in arbitrary order, mapped to their reference query and the ID columns it omits.
STATEMENTS_WITHOUT_IDS = {
    star.load_star_v1: (star_sql.FACTS_V1, ["fact_id"]),
    star.load_star_v2: (star_sql.FACTS_V2, ["fact_id"]),
    exports.region_star: (
        exports_sql.REGION_STAR_VALUES,
        ["fact_id", "person_id", "region_id", "population_id"],
    ),
}


def job_name(job):
    return f"{job.__module__.rpartition('.')[2]}.{job.__name__}"


@pytest.mark.parametrize("job", STATEMENTS, ids=job_name)
def test_job_matches_reference_sql(spark, on_every_input, job):
    on_every_input(
        lambda data_dir: assert_matches_sql(
            job(spark, data_dir), data_dir, STATEMENTS[job]
        )
    )


@pytest.mark.parametrize("job", STATEMENTS_WITHOUT_IDS, ids=job_name)
def test_job_matches_reference_sql_and_assigns_sequential_ids(
    spark, on_every_input, job
):
    sql, id_columns = STATEMENTS_WITHOUT_IDS[job]

    def check(data_dir):
        result_df = job(spark, data_dir)
        assert_matches_sql(result_df.drop(*id_columns), data_dir, sql)
        for column in id_columns:
            assert_sequential(result_df, column)

    on_every_input(check)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "job",
    [
        builds.build_v2,
        exports.region_export,
        exports.person_frame,
        star.health_factors,
        marts.overview,
        maintenance.renumber_facts,
        maintenance.append_healthcare_members,
        maintenance.merge_revisions,
    ],
    ids=job_name,
)
def test_job_matches_reference_sql_with_shuffle_joins_and_many_tasks(
    spark, awkward_dir, job
):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, STATEMENTS[job])
