"""End-to-end warehouse maintenance jobs: run the yearly cycle and merge revisions into the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from starloom.operators.constraints import verify_keys
from starloom.operators.facts import join_dimensions
from starloom.operators.joins import union_all
from starloom.operators.lookups import join_lookup
from starloom.operators.revisions import latest
from starloom.plans import maintenance
from starloom.plans.integrity import write_statistics
from starloom.plans.marts import COVERAGE, MARTS_V1, write_marts
from starloom.plans.revised_tables import UpsertTable
from starloom.plans.star import table_label, get_or_bootstrap_warehouse
from starloom.schemas import FACT, STAR_V1
from starloom.sources.inputs import to_staging_schema, read_revisions, read_staged
from starloom.sources.warehouse import Load, Snapshot

# Tracks the latest revision applied to the star schema for each report.
APPLIED_REVISIONS = UpsertTable("applied_revisions", ())


def yearly_cycle(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate dimensions, repair orphaned foreign keys and load the new year, publishing marts after each stage.

    Returns table row counts, the number of facts each mart covers and case totals, for the initial
    state (stage 1) and after each step. The totals show that no step dropped any cases.
    """
    warehouse = get_or_bootstrap_warehouse(spark, data_dir, target)
    with warehouse.load() as load:
        write_marts(load, load.star(STAR_V1), MARTS_V1)
    snapshots = [warehouse.snapshot()]
    for repair in (
        maintenance.merge_duplicate_members,
        maintenance.add_placeholder_members,
    ):
        repair(spark, data_dir, warehouse.root)
        snapshots.append(warehouse.snapshot())
    maintenance.load_year(warehouse, read_staged(spark, data_dir))
    with warehouse.load() as final_load:
        verify_keys(final_load.star(STAR_V1), unique_facts=False)
        write_statistics(final_load)
    stages = enumerate([*snapshots, final_load], start=1)
    return union_all(
        _compute_table_sizes(snapshot).select(lit(stage).alias("stage"), "*")
        for stage, snapshot in stages
    )


def merge_revisions_into_star(load: Load, revisions: DataFrame) -> bool:
    """Upsert each report's latest revision into the fact table, or delete its facts if that revision is a withdrawal.

    Already applied and stale revisions are skipped. Only year partitions with deleted or inserted
    facts are rewritten. Returns whether any revision was applied.
    """
    APPLIED_REVISIONS.ensure(load)
    changes = APPLIED_REVISIONS.apply(load, revisions)
    if not changes:
        return False
    active_revisions = join_lookup(
        to_staging_schema(revisions),
        changes.added.select("revision_id"),
        ["revision_id"],
        "left_semi",
    )
    active_revisions = latest(
        active_revisions, ["fact_id"], active_revisions.drop("fact_id").columns
    )
    resolved_star, _ = maintenance.resolve_dimension_keys(
        load, load.scratch.keep(active_revisions), lit(True)
    )
    new_facts = load.scratch.keep(resolved_star.facts.select(*FACT.columns))
    verify_keys(resolved_star._replace(facts=new_facts))

    facts = load.table(FACT.name)
    superseded_facts = join_lookup(facts, changes.ids, ["fact_id"], "left_semi")
    affected_years = [
        row.year
        for row in union_all([superseded_facts, new_facts])
        .select("year")
        .distinct()
        .collect()
    ]
    partition_filter = col("year").isin(affected_years) | (
        isnull("year") & lit(None in affected_years)
    )
    unchanged_facts = join_lookup(
        facts.filter(partition_filter), changes.ids, ["fact_id"], "left_anti"
    )
    load.replace_partitions(
        load.declaration(FACT.name),
        affected_years,
        union_all([unchanged_facts, new_facts]),
    )
    return True


def apply_revisions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the revision feed into the star schema, inserting missing members, and publish the version 1 marts.

    Returns every fact with its dimension attributes and a ``revised`` flag.
    """
    with get_or_bootstrap_warehouse(spark, data_dir, target).load() as load:
        if merge_revisions_into_star(load, read_revisions(spark, data_dir)):
            maintenance.refresh_summaries(load)
        if not all(mart.name in load for mart in MARTS_V1):
            write_marts(load, load.star(STAR_V1), MARTS_V1)
    revised_flags = APPLIED_REVISIONS.read(load).select(
        "fact_id", lit(True).alias("revised")
    )
    star = load.star(STAR_V1)
    flagged_facts = join_lookup(star.facts, revised_flags, ["fact_id"], "left").fillna(
        {"revised": False}
    )
    denormalised_facts = join_dimensions(star._replace(facts=flagged_facts), "left")
    return denormalised_facts.select(
        *denormalised_facts.drop("revised").columns, "revised"
    )


def _compute_table_sizes(snapshot: Snapshot) -> DataFrame:
    table_totals = (
        snapshot.table(table.name).select(
            table_label(table),
            count("*").alias("row_count"),
            F.sum(
                "breast_cancer_cases" if table is FACT else lit(None).cast("int")
            ).alias("total_cases"),
        )
        for table in STAR_V1.tables
    )
    mart_coverage = snapshot.table(COVERAGE).filter(
        col("mart").isin([mart.name for mart in MARTS_V1])
    )
    return union_all(
        [*table_totals, mart_coverage.toDF("table_name", "row_count", "total_cases")]
    )
