"""Incremental maintenance jobs that update a warehouse's star schema without a full rebuild.

The input directory is read-only. Each job operates on the tables in its ``target`` warehouse, so it
sees the results of earlier jobs, and refreshes the marts and statistics published there. A warehouse
without a star schema is bootstrapped from a copy of the stored one. All jobs are idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from starloom.operators import dimensions
from starloom.operators.constraints import find_orphan_foreign_keys, verify_keys
from starloom.operators.facts import hot_foreign_keys
from starloom.operators.joins import all_not_null, union_all
from starloom.operators.keys import get_next_ids
from starloom.operators.lookups import HotKeys, join_lookup
from starloom.operators.revisions import latest
from starloom.operators.summaries import (
    FACT_COUNT,
    Mart,
    present,
    aggregate_by_country,
    total,
)
from starloom.plans.integrity import STATISTICS, write_statistics
from starloom.plans.marts import refresh_marts
from starloom.plans.revised_tables import UpsertTable
from starloom.plans.star import get_or_bootstrap_warehouse
from starloom.schemas import (
    COUNTRY_ATTRIBUTE_COLUMNS,
    DEFAULT_YEAR,
    DIM_COUNTRY,
    DIM_HEALTHCARE,
    DIMENSION_KEYS,
    FACT,
    MEASURE_COLUMNS,
    STAR_V1,
    STORED_DIMENSIONS,
    STORED_FACTS,
    STORED_NAMES,
    Field,
    StarFrames,
    Table,
    fields_of,
)
from starloom.session import run_concurrently
from starloom.sources.inputs import (
    to_staging_schema,
    read_revisions,
    read_staged,
    read_table,
)
from starloom.sources.warehouse import Load, Snapshot, Warehouse
from starloom.storage import ScratchSpace

COUNTRY_HISTORY = "dim_country_history"
RETIRED_MEMBERS = "retired_members"
PLACEHOLDER_MEMBERS = "new_placeholder_members"
FACT_MEASURES = UpsertTable("fact_measures", ("year", *MEASURE_COLUMNS))
RENUMBERED_FACTS = Table(
    "fact_renumbered",
    (Field("new_fact_id", "bigint"), *fields_of(*FACT.columns)),
    "new_fact_id",
)
REGION_YEARS = Mart(
    "region_years",
    (("year", "region"),),
    {
        "facts": FACT_COUNT,
        "total_cases": total("cases"),
        "total_deaths": total("deaths"),
    },
)


def ensure_dimension(load: Load, data_dir: str, table: Table) -> DataFrame:
    """Return the warehouse's dimension table, initializing it from the stored dimension if it is missing."""
    if table.name in load:
        return load.table(table.name)
    return load.replace(
        table, read_table(load.spark, data_dir, STORED_DIMENSIONS[table.key])
    )


def get_next_member_id(load: Load, table: Table) -> int:
    """Return the next surrogate key: one more than the maximum across the dimension and the fact table."""
    key_dfs = [load.table(name) for name in (table.name, FACT.name) if name in load]
    return get_next_ids([table.key], key_dfs)[table.key]


def refresh_summaries(load: Load) -> None:
    """Refresh the published marts and statistics if the warehouse contains a star schema."""
    if FACT.name in load:
        refresh_marts(load, load.star(STAR_V1))
        if STATISTICS in load:
            write_statistics(load)


def append_members(
    load: Load, table: Table, source_df: DataFrame, start_id: int
) -> DataFrame:
    """Append new members from ``source_df`` with ids starting at ``start_id``, and return the full dimension."""
    new_members = dimensions.find_new_members(source_df, load.table(table.name), table)
    load.append(table, dimensions.sort_members(new_members, table), start_id)
    return load.table(table.name)


def resolve_dimension_keys(
    load: Load, source_df: DataFrame, is_fact_row: Column
) -> tuple[StarFrames, int]:
    """Append missing members, and resolve each row that satisfies ``is_fact_row`` to the lowest matching member ids.

    New ids never collide with member ids or foreign keys, including orphans. Also returns the next available fact id.
    """
    current_star = load.star(STAR_V1)
    tables = _get_dimension_tables(load)
    next_ids = get_next_ids(
        [FACT.key, *STAR_V1.keys], [current_star.facts, *current_star.members.values()]
    )

    def extend_dimension(table: Table) -> DataFrame:
        # Non-fact rows contribute a member only if it satisfies the dimension's NOT NULL constraints.
        required_columns = [field.name for field in table.required_fields]
        candidates = (
            source_df.filter(is_fact_row | all_not_null(required_columns))
            if required_columns
            else source_df
        )
        return append_members(load, table, candidates, next_ids[table.key])

    members = dict(
        zip(
            STAR_V1.keys,
            run_concurrently(
                load.spark, *(partial(extend_dimension, table) for table in tables)
            ),
        )
    )
    facts = source_df.filter(is_fact_row)
    hot_keys = HotKeys(facts, *(table.value_columns for table in tables))
    for table in tables:
        ids = dimensions.get_min_member_ids(
            members[table.key], table.key, table.value_columns
        )
        facts = join_lookup(
            facts, ids, table.value_columns, hot=hot_keys, null_safe=True
        ).drop(*table.value_columns)
    return StarFrames(facts, members), next_ids[FACT.key]


def load_year(
    warehouse: Warehouse, staged_df: DataFrame, year: int = DEFAULT_YEAR
) -> None:
    """Overwrite one year's fact partition with the staged rows, leaving other partitions untouched.

    Unlike in a full build, rows are joined to each dimension on all of its attribute columns, so each
    produces exactly one fact.
    """
    with warehouse.load() as load:
        resolved_star, start_id = resolve_dimension_keys(
            load, staged_df, all_not_null(STAR_V1.match_columns)
        )
        facts = load.replace_partition(
            load.declaration(FACT.name), year, resolved_star.facts, start_id
        )
        verify_keys(StarFrames(facts, resolved_star.members))
        refresh_summaries(load)


def append_year(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Overwrite one year's facts from the staging table, and return fact totals by year and region."""
    warehouse = get_or_bootstrap_warehouse(spark, data_dir, target)
    load_year(warehouse, read_staged(spark, data_dir), year)
    star = warehouse.snapshot().star(STAR_V1)
    return present(
        aggregate_by_country(star, REGION_YEARS.grain, REGION_YEARS.quantities, "left"),
        REGION_YEARS,
    )


def append_healthcare_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append new members from staging to the healthcare dimension; ``stored_id`` is null for the new rows."""
    table = DIM_HEALTHCARE
    with Warehouse(spark, target).load() as load:
        ensure_dimension(load, data_dir, table)
        start_id = get_next_member_id(load, table)
        members = append_members(load, table, read_staged(spark, data_dir), start_id)
        if STATISTICS in load:
            write_statistics(load)
    key = col(table.key)
    return members.select(
        key, when(key < start_id, key).alias("stored_id"), *table.value_columns
    )


def upsert_countries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest reported attributes into the country dimension (SCD Type 1), preserving existing ids.

    Returns every member with the ``action`` taken: inserted, updated or unchanged.
    """
    attributes = struct(*COUNTRY_ATTRIBUTE_COLUMNS)
    latest_reports = latest(
        _read_country_reports(spark, data_dir),
        ["country_name"],
        COUNTRY_ATTRIBUTE_COLUMNS,
    )
    with Warehouse(spark, target).load() as load:
        existing, updates = run_concurrently(
            spark,
            partial(ensure_dimension, load, data_dir, DIM_COUNTRY),
            partial(load.scratch.keep, latest_reports),
        )
        table = load.declaration(DIM_COUNTRY.name)
        joined = existing.join(
            updates.select("country_name", attributes.alias("reported")),
            "country_name",
            "left",
        )
        updated = joined.withColumn("described", coalesce("reported", attributes))
        load.replace(table, updated.select("country_id", "country_name", "described.*"))
        new_countries = updates.join(existing, "country_name", "left_anti")
        load.append(
            table,
            dimensions.sort_members(new_countries, table),
            get_next_member_id(load, table),
        )
        refresh_summaries(load)
    previous = existing.select(
        "country_id", col("country_id").alias("stored_id"), attributes.alias("stored")
    )
    action = when(isnull("stored_id"), "inserted").when(
        col("stored") == attributes, "unchanged"
    )
    result = load.table(table.name).join(previous, "country_id", "left")
    return result.select(
        "country_id",
        "stored_id",
        *table.value_columns,
        action.otherwise("updated").alias("action"),
    )


def country_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of country attributes, using the latest revision per country and day."""
    reports = _read_country_reports(spark, data_dir).withColumn(
        "day", to_date("issued_at")
    )
    daily_latest = latest(reports, ["country_name", "day"], COUNTRY_ATTRIBUTE_COLUMNS)
    history = dimensions.build_scd2_history(
        daily_latest, "country_name", COUNTRY_ATTRIBUTE_COLUMNS
    )
    return Warehouse(spark, target).publish(COUNTRY_HISTORY, history)


def merge_duplicate_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate dimension members, keeping the lowest id, and remap the facts' foreign keys to it.

    Returns each retired id with its surviving id and the number of facts remapped.
    """
    with get_or_bootstrap_warehouse(spark, data_dir, target).load() as load:
        star = load.star(STAR_V1)

        def deduplicate(table: Table) -> DataFrame:
            members = star.members[table.key]
            deduplicated = load.replace(
                table,
                dimensions.get_min_member_ids(members, table.key, table.value_columns),
            )
            return load.scratch.keep(
                dimensions.retired_members(members, deduplicated, table)
            )

        tables = _get_dimension_tables(load)
        facts, remap_summaries, hot_keys = star.facts, [], hot_foreign_keys(star)
        for table, id_map in zip(
            tables,
            run_concurrently(spark, *(partial(deduplicate, table) for table in tables)),
        ):
            facts = join_lookup(facts, id_map, [table.key], "left", hot=hot_keys)
            facts = facts.withColumn(
                table.key, coalesce("surviving_id", table.key)
            ).drop("surviving_id")
            remap_summaries.append(_summarize_key_remapping(star.facts, table, id_map))
        report = load.replace(RETIRED_MEMBERS, union_all(remap_summaries))
        if not report.filter("facts_moved > 0").isEmpty():
            load.replace(load.declaration(FACT.name), facts)
        refresh_summaries(load)
    return report


def add_placeholder_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert a placeholder member with null attributes for each orphan foreign key, so marts retain those facts.

    The fact table is not rewritten, and a late-arriving member can replace its placeholder.
    Returns each placeholder with the number of facts that reference it.
    """
    with get_or_bootstrap_warehouse(spark, data_dir, target).load() as load:
        star = load.star(STAR_V1)

        def add_placeholders(table: Table) -> DataFrame:
            orphans = load.scratch.keep(find_orphan_foreign_keys(star, table.key))
            null_attributes = (
                lit(None).alias(column) for column in table.value_columns
            )
            load.append(
                table,
                orphans.select(col("missing_id").alias(table.key), *null_attributes),
            )
            return orphans.selectExpr(
                f"'{STORED_NAMES[table.name]}' AS dimension",
                "missing_id AS member_id",
                "facts",
            )

        added = run_concurrently(
            spark,
            *(
                partial(add_placeholders, table)
                for table in _get_dimension_tables(load)
            ),
        )
        verify_keys(load.star(STAR_V1), unique_facts=False)
        refresh_summaries(load)
        return load.replace(PLACEHOLDER_MEMBERS, union_all(added))


def renumber_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the facts and write them with new deterministic, consecutive ids."""
    with Warehouse(spark, target).load() as load:
        facts = _read_facts(load, data_dir).distinct()
        return load.replace(
            RENUMBERED_FACTS,
            facts.orderBy("year", "fact_id", *DIMENSION_KEYS, *MEASURE_COLUMNS),
        )


def merge_revisions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the revision feed into the fact measures: upsert new and corrected reports, and delete withdrawn ones.

    Returns each resulting row with its merge ``action``: kept, updated or inserted.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.load() as load:
        facts = _read_facts(load, data_dir)
        FACT_MEASURES.ensure(load, facts)
    with warehouse.load() as load:
        FACT_MEASURES.apply(load, read_revisions(spark, data_dir))
    merged = FACT_MEASURES.read(load)
    revised = ScratchSpace(spark).keep(merged.filter("revision_id IS NOT NULL"))
    updated_ids = join_lookup(
        facts.select("fact_id"), revised, ["fact_id"], "left_semi"
    ).distinct()
    revised = revised.join(
        updated_ids.withColumn("action", lit("updated")), "fact_id", "left"
    )
    unchanged = merged.filter("revision_id IS NULL").withColumn("action", lit("kept"))
    return unchanged.unionByName(revised.fillna({"action": "inserted"})).select(
        "fact_id", *FACT_MEASURES.columns, "action"
    )


def _read_facts(snapshot: Snapshot, data_dir: str) -> DataFrame:
    """Read the warehouse's fact table, falling back to the stored facts if it does not exist."""
    return (
        snapshot.table(FACT.name)
        if FACT.name in snapshot
        else read_table(snapshot.spark, data_dir, STORED_FACTS)
    )


def _get_dimension_tables(snapshot: Snapshot) -> list[Table]:
    return [
        snapshot.declaration(dimension.table.name) for dimension in STAR_V1.dimensions
    ]


def _read_country_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_staging_schema(read_revisions(spark, data_dir)).filter(
        "NOT withdrawn AND country_name IS NOT NULL"
    )


def _summarize_key_remapping(
    facts: DataFrame, table: Table, id_map: DataFrame
) -> DataFrame:
    fact_counts = facts.groupBy(table.key).count().join(id_map, table.key, "left_semi")
    return id_map.join(fact_counts, table.key, "left").select(
        lit(STORED_NAMES[table.name]).alias("dimension"),
        col(table.key).alias("retired_id"),
        "surviving_id",
        zeroifnull("count").alias("facts_moved"),
    )
