"""Incrementally maintain a rollup of the current reports as revisions arrive.

Applying revisions is idempotent and order-independent. These steps are shared by the batch
refresh in this module and the streaming jobs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.operators.joins import union_all
from starloom.operators.lookups import join_lookup
from starloom.operators.summaries import (
    QUANTITIES,
    reaggregate_sums,
    aggregate_by_country,
    aggregate_rows,
    summarise,
)
from starloom.plans.marts import MORTALITY_ROLLUP
from starloom.plans.revised_tables import UpsertTable
from starloom.schemas import StarFrames
from starloom.sources.inputs import read_revisions, read_stored_star
from starloom.sources.warehouse import Load, Warehouse

LIVE_ROLLUP = replace(MORTALITY_ROLLUP, name="live_mortality_rollup", with_level=True)
ROLLUP_SUMS = f"{LIVE_ROLLUP.name}_sums"
ROLLUP_REPORTS = UpsertTable(
    f"{LIVE_ROLLUP.name}_reports",
    (
        *LIVE_ROLLUP.grain,
        *(QUANTITIES[quantity] for quantity in LIVE_ROLLUP.quantities),
    ),
)


def start_rollup(load: Load, stored: StarFrames | None = None) -> None:
    """Initialize the rollup if it does not exist, either from the ``stored`` facts or as an empty table."""
    if LIVE_ROLLUP.name not in load:
        ROLLUP_REPORTS.ensure(load)
        _write_rollup(
            load,
            (
                _aggregate_stored_facts(stored)
                if stored
                else _aggregate_reports(ROLLUP_REPORTS.read(load))
            ),
        )


def update_rollup(
    load: Load, revisions: DataFrame, stored: StarFrames | None = None
) -> None:
    """Add new report versions to the rollup sums and subtract the versions they supersede.

    A report's first revision supersedes its rows in ``stored``, the star schema the rollup was initialized from.
    """
    changes = ROLLUP_REPORTS.apply(load, revisions)
    if not changes:
        return
    terms = [
        (1, load.table(ROLLUP_SUMS)),
        (1, _aggregate_reports(changes.added)),
        (-1, _aggregate_reports(changes.removed)),
    ]
    if stored:
        superseded_df = join_lookup(
            stored.facts, changes.first_revised, ["fact_id"], "left_semi"
        )
        terms.append(
            (-1, _aggregate_stored_facts(StarFrames(superseded_df, stored.members)))
        )
    signed_df = union_all(
        sums_df.withColumn("sign", lit(sign)) for sign, sums_df in terms
    )
    _write_rollup(
        load,
        reaggregate_sums(
            signed_df, LIVE_ROLLUP.grain, LIVE_ROLLUP.quantities, col("sign")
        ).filter("facts > 0"),
    )


def refresh_mortality_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the published rollup of the stored facts from the revision feed, without a full recompute."""
    stored = read_stored_star(spark, data_dir, "country_id")
    warehouse = Warehouse(spark, target)
    with warehouse.load() as load:
        start_rollup(load, stored)
    with warehouse.load() as load:
        update_rollup(load, read_revisions(spark, data_dir), stored)
        return load.table(LIVE_ROLLUP.name)


def _aggregate_reports(reports_df: DataFrame) -> DataFrame:
    return aggregate_rows(reports_df, LIVE_ROLLUP.grain, LIVE_ROLLUP.quantities)


def _aggregate_stored_facts(star: StarFrames) -> DataFrame:
    return aggregate_by_country(star, LIVE_ROLLUP.grain, LIVE_ROLLUP.quantities)


def _write_rollup(load: Load, sums_df: DataFrame) -> None:
    load.replace(
        LIVE_ROLLUP.name, summarise(load.replace(ROLLUP_SUMS, sums_df), LIVE_ROLLUP)
    )
