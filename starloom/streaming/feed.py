"""Streaming jobs for the revision feed. They accept arbitrarily late revisions and deduplicate redeliveries."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from starloom.operators.dimensions import get_min_member_ids
from starloom.operators.facts import hot_natural_keys
from starloom.operators.joins import all_not_null, join_null_safe, union_all
from starloom.operators.lookups import join_lookup
from starloom.plans.incremental import (
    LIVE_ROLLUP,
    ROLLUP_REPORTS,
    start_rollup,
    update_rollup,
)
from starloom.plans.maintenance import append_members, get_next_member_id
from starloom.plans.revised_tables import UpsertTable
from starloom.schemas import (
    DIM_HEALTH_FACTORS,
    FACT,
    FACTOR_COLUMNS,
    FLAT_COLUMNS,
    MEASURE_COLUMNS,
    STAR_V1,
    STAT_REVISIONS,
    STORED_DIMENSIONS,
    Table,
    fields_of,
)
from starloom.session import run_concurrently
from starloom.sources.inputs import (
    to_staging_schema,
    read_stored_star,
    read_table,
    with_default_year,
)
from starloom.sources.warehouse import Load, Warehouse
from starloom.storage import ScratchSpace
from starloom.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

LATENESS_THRESHOLD = timedelta(hours=24)

REPORTS = UpsertTable("current_reports", ("year", *FLAT_COLUMNS))
FACTOR_REVISIONS = Table(
    "factor_revisions", fields_of("revision_id", "received_at", *FACTOR_COLUMNS)
)
RESOLVED_FACTS = Table("revision_facts", fields_of("revision_id", *FACT.columns))
UNRESOLVED_FACTS = Table("unresolved_revision_facts", RESOLVED_FACTS.fields)
ARRIVALS = Table(
    "revision_arrivals",
    fields_of("revision_id", "issued_at", "received_at", "withdrawn", "region"),
)
DAILY_LATENESS = "daily_lateness"


def current_reports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest revision of each report and return the reports that are not withdrawn."""
    feed_df = _read_feed(spark, data_dir, pace).select(*REPORTS.feed_columns)
    snapshot = run_stream(
        "current_reports",
        feed_df,
        Warehouse(spark, target),
        pace,
        REPORTS.ensure,
        REPORTS.apply,
    )
    return REPORTS.read(snapshot).select("fact_id", "revision_id", *REPORTS.columns)


def mortality_rollup(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the mortality rollup as reports are added, corrected and withdrawn."""
    feed_df = _read_feed(spark, data_dir, pace).select(*ROLLUP_REPORTS.feed_columns)
    snapshot = run_stream(
        "mortality_rollup",
        feed_df,
        Warehouse(spark, target),
        pace,
        start_rollup,
        update_rollup,
    )
    return snapshot.table(LIVE_ROLLUP.name)


def factor_members(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append new risk-factor combinations from the feed to the stored dimension, with stable surrogate keys.

    Returns the new members, each with its first received date and revision count.
    """
    table = DIM_HEALTH_FACTORS
    stored_df = read_table(spark, data_dir, STORED_DIMENSIONS[table.key])

    def prepare(load: Load) -> None:
        load.ensure(table, stored_df)
        load.ensure(FACTOR_REVISIONS)

    def apply_batch(load: Load, batch_df: DataFrame) -> None:
        new_revisions_df = load.append(
            FACTOR_REVISIONS, get_new_revisions(load, batch_df, FACTOR_REVISIONS)
        )
        append_members(load, table, new_revisions_df, get_next_member_id(load, table))

    feed_df = (
        _read_feed(spark, data_dir, pace)
        .filter("NOT withdrawn")
        .select(*FACTOR_REVISIONS.columns)
    )
    snapshot = run_stream(
        "factor_members", feed_df, Warehouse(spark, target), pace, prepare, apply_batch
    )
    usage_df = (
        snapshot.table(FACTOR_REVISIONS.name)
        .groupBy(*FACTOR_COLUMNS)
        .agg(
            to_date(F.min("received_at")).alias("first_received_day"),
            count("*").alias("revisions"),
        )
    )
    return join_null_safe(
        snapshot.table(table.name).join(stored_df, table.key, "left_anti"),
        usage_df,
        FACTOR_COLUMNS,
    )


def look_up_keys(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Build facts from incoming reports by looking up their surrogate keys in the stored star schema.

    Facts with an unresolved key go to a separate table. The dimensions are read once, when the job starts.
    """
    members = read_stored_star(spark, data_dir).members
    lookups = ScratchSpace(spark).keep_all(
        get_min_member_ids(members[d.key], d.key, d.match_on)
        for d in STAR_V1.dimensions
    )

    def prepare(load: Load) -> None:
        load.ensure(RESOLVED_FACTS)
        load.ensure(UNRESOLVED_FACTS)

    def apply_batch(load: Load, batch_df: DataFrame) -> None:
        joined_df = get_new_revisions(load, batch_df, RESOLVED_FACTS, UNRESOLVED_FACTS)
        hot_keys = hot_natural_keys(batch_df, STAR_V1.dimensions)
        for dimension, lookup_df in zip(STAR_V1.dimensions, lookups):
            joined_df = join_lookup(
                joined_df, lookup_df, dimension.match_on, "left", hot=hot_keys
            )
        facts_df = load.scratch.keep(joined_df.select(*RESOLVED_FACTS.columns))
        run_concurrently(
            spark,
            partial(
                load.append, RESOLVED_FACTS, facts_df.filter(all_not_null(STAR_V1.keys))
            ),
            partial(
                load.append,
                UNRESOLVED_FACTS,
                facts_df.filter(~all_not_null(STAR_V1.keys)),
            ),
        )

    columns = [
        "revision_id",
        "fact_id",
        "year",
        *STAR_V1.match_columns,
        *MEASURE_COLUMNS,
    ]
    feed_df = (
        to_staging_schema(_read_feed(spark, data_dir, pace))
        .filter("NOT withdrawn")
        .select(*columns)
    )
    snapshot = run_stream(
        "look_up_keys", feed_df, Warehouse(spark, target), pace, prepare, apply_batch
    )
    resolved_df = snapshot.table(RESOLVED_FACTS.name).withColumn("resolved", lit(True))
    return resolved_df.unionByName(
        snapshot.table(UNRESOLVED_FACTS.name).withColumn("resolved", lit(False))
    )


def daily_lateness(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate feed metrics by issue date and region, including total revisions and those over a day late."""

    def prepare(load: Load) -> None:
        load.ensure(
            Table.like(DAILY_LATENESS, _to_lateness_metrics(load.ensure(ARRIVALS)))
        )

    def apply_batch(load: Load, batch_df: DataFrame) -> None:
        new_revisions_df = load.append(
            ARRIVALS, get_new_revisions(load, batch_df, ARRIVALS)
        )
        sum_exprs = (
            F.sum(column).alias(column)
            for column in ("revisions", "withdrawals", "late_revisions")
        )
        grouped = (
            load.table(DAILY_LATENESS)
            .unionByName(_to_lateness_metrics(new_revisions_df))
            .groupBy("issue_day", "region")
        )
        load.replace(
            DAILY_LATENESS,
            grouped.agg(
                *sum_exprs, F.max("max_delay_seconds").alias("max_delay_seconds")
            ),
        )

    feed_df = _read_feed(spark, data_dir, pace).select(*ARRIVALS.columns)
    snapshot = run_stream(
        "daily_lateness", feed_df, Warehouse(spark, target), pace, prepare, apply_batch
    )
    return snapshot.table(DAILY_LATENESS)


def get_new_revisions(load: Load, batch_df: DataFrame, *tables: Table) -> DataFrame:
    """Deduplicate the batch and return the revisions not yet present in any of the tables.

    The table scan is filtered to the batch's id range. Ids increase over time, so Parquet statistics
    let the scan skip most of the history, and a small batch is broadcast-joined to the remaining rows.
    """
    if not any(load.folders(table.name) for table in tables):
        return batch_df.distinct()
    revisions_df = load.scratch.keep(batch_df.distinct())
    min_id, max_id = revisions_df.agg(
        F.min("revision_id"), F.max("revision_id")
    ).first()
    existing_df = union_all(
        load.table(table.name).select("revision_id") for table in tables
    )
    redelivered_df = existing_df.filter(
        col("revision_id").between(min_id, max_id)
    ).join(revisions_df, "revision_id", "left_semi")
    return revisions_df.join(redelivered_df, "revision_id", "left_anti")


def _read_feed(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return with_default_year(read_stream(spark, data_dir, STAT_REVISIONS, pace))


def _to_lateness_metrics(revisions_df: DataFrame) -> DataFrame:
    """Map each revision to an unaggregated row of the daily lateness metrics."""
    delay = col("received_at") - col("issued_at")
    return revisions_df.select(
        to_date("issued_at").alias("issue_day"),
        "region",
        lit(1).cast("bigint").alias("revisions"),
        col("withdrawn").cast("bigint").alias("withdrawals"),
        (delay > LATENESS_THRESHOLD).cast("bigint").alias("late_revisions"),
        delay.cast("decimal(20,6)").cast("double").alias("max_delay_seconds"),
    )
