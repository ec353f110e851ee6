"""Select the latest revision of each report from the revision feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, max_by, struct, to_date, when

# The most recently issued revision takes precedence, with ties broken by the highest id.
ORDER_COLUMNS = ("issued_at", "revision_id")


def recency_key() -> Column:
    """Return a sort key that is greatest for the latest revision."""
    return struct(*ORDER_COLUMNS)


def latest(
    revisions: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``columns`` of the latest revision in each group.

    Uses an aggregate instead of a window, so each task shuffles one row per group, regardless of
    how many revisions a report has.
    """
    latest_revision = max_by(struct(*columns), recency_key())
    return (
        revisions.groupBy(*group_by)
        .agg(latest_revision.alias("latest"))
        .select(*group_by, "latest.*")
    )


def get_latest_as_of(
    revisions: DataFrame, cutoffs: Sequence[date], columns: Sequence[str]
) -> DataFrame:
    """Return the ``columns`` of each report's latest revision received before each ``as_of`` cutoff, unless withdrawn.

    All cutoffs are computed in one aggregation, without duplicating the feed for each.
    """
    revision = struct("withdrawn", *columns)
    sort_key = recency_key()
    received = to_date("received_at")
    snapshots = [
        struct(
            lit(cutoff).alias("as_of"),
            max_by(revision, when(received < cutoff, sort_key)).alias("report"),
        )
        for cutoff in sorted(set(cutoffs))
    ]
    reports = revisions.groupBy("fact_id").agg(array(*snapshots).alias("known"))
    return (
        reports.select(inline("known"))
        .select("as_of", "report.*")
        .filter("NOT withdrawn")
    )
