"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from starloom.schemas import FACTOR_COLUMNS, STAT_REVISIONS
from starloom.sources.warehouse import Load
from starloom.streaming import deliveries, deliveries_sql, feed, feed_sql
from starloom.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import (
    make_edge_case_tables,
    append_input_file,
    report,
    make_revision,
    write_tables,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    [
        pytest.param(
            deliveries.ingest_lines,
            "import_lines",
            deliveries_sql.TOTALS_PER_FILE,
            id="lines",
        ),
        pytest.param(
            feed.current_reports,
            "stat_revisions",
            feed_sql.CURRENT_REPORTS,
            id="reports",
        ),
        pytest.param(
            feed.mortality_rollup,
            "stat_revisions",
            feed_sql.MORTALITY_ROLLUP,
            id="rollup",
        ),
        pytest.param(
            feed.look_up_keys, "stat_revisions", feed_sql.LINKED_REVISIONS, id="keys"
        ),
        pytest.param(
            feed.daily_lateness,
            "stat_revisions",
            feed_sql.DAILY_LATENESS,
            id="lateness",
        ),
    ],
)
def test_micro_batches_with_restart_match_batch_result(
    spark, tmp_path, warehouse, job, source, sql
):
    tables = make_edge_case_tables()
    rows = tables[source]
    data_dir = write_tables(tmp_path / "data", **tables | {source: rows[0::3]})
    job(spark, data_dir, warehouse.root)
    append_input_file(tmp_path / "data", source, rows[1::3])
    append_input_file(tmp_path / "data", source, rows[2::3])
    assert_matches_sql(
        job(spark, data_dir, warehouse.root, ONE_FILE_PER_BATCH), data_dir, sql
    )
    assert [
        stream["last_batch"] for stream in warehouse.snapshot().streams.values()
    ] == [2]


def test_running_stream_reclaims_old_versions(spark, awkward_dir, tmp_path, warehouse):
    rollup_df = feed.mortality_rollup(
        spark, awkward_dir, warehouse.root, Pace(files_per_batch=1, keep_versions=1)
    )
    assert_matches_sql(rollup_df, awkward_dir, feed_sql.MORTALITY_ROLLUP)
    assert warehouse.unused_folders() == []
    assert len(list((tmp_path / "warehouse" / "_manifests").glob("*.json"))) == 1


def test_added_factor_members_match_sql(spark, on_every_input):
    def check(data_dir):
        added_df = feed.factor_members(spark, data_dir)
        assert_matches_sql(
            added_df.drop("factor_id"), data_dir, feed_sql.ADDED_FACTOR_MEMBERS
        )

    on_every_input(check)


def test_member_surrogate_keys_are_stable_across_batches(spark, tmp_path, warehouse):
    first_revision = make_revision(1, 1, day=9, obesity_rate="9")
    data_dir = write_tables(
        tmp_path / "data",
        stored_factors=[report(factor_id=40)],
        stat_revisions=[first_revision],
    )
    feed.factor_members(spark, data_dir, warehouse.root)
    next_batch = [
        first_revision,
        make_revision(2, 1, obesity_rate="9"),
        make_revision(3, 1, obesity_rate=None),
        make_revision(4, 1),
    ]
    append_input_file(tmp_path / "data", "stat_revisions", next_batch)
    added_df = feed.factor_members(spark, data_dir, warehouse.root)
    actual_df = added_df.selectExpr(
        "factor_id", FACTOR_COLUMNS[0], "day(first_received_day)", "revisions"
    )
    assert_rows_equal(actual_df, [(41, 9, 1, 2), (42, None, 1, 1)])


def test_only_newer_revision_restores_withdrawn_report(spark, tmp_path, warehouse):
    for revision, expected in (
        (make_revision(1, 5, day=2, withdrawn=True), []),
        (make_revision(2, 5, day=1), []),
        (make_revision(3, 5, day=2), [(5, 3)]),
    ):
        append_input_file(tmp_path / "data", "stat_revisions", [revision])
        current_df = feed.current_reports(spark, str(tmp_path / "data"), warehouse.root)
        assert_rows_equal(current_df.select("fact_id", "revision_id"), expected)


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(
    spark, tmp_path, warehouse, monkeypatch, published
):
    data_dir = write_tables(tmp_path / "data", stat_revisions=[make_revision(1, 1)])
    copy_feed = partial(
        run_stream,
        "copy",
        read_stream(spark, data_dir, STAT_REVISIONS, AVAILABLE_NOW),
        warehouse,
        AVAILABLE_NOW,
        lambda load: load.ensure(STAT_REVISIONS),
        lambda load, batch_df: load.append(STAT_REVISIONS, batch_df),
    )
    copy_feed()
    append_input_file(tmp_path / "data", "stat_revisions", [make_revision(2, 1)])
    original_exit = Load.__exit__

    def exit_with_failure(load, *exc_info):
        if "stat_revisions" in load and load.streams != warehouse.snapshot().streams:
            if published:
                original_exit(load, *exc_info)
            raise RuntimeError("made-up stop")
        original_exit(load, *exc_info)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(Load, "__exit__", exit_with_failure)
        copy_feed()
    assert warehouse.table("stat_revisions").count() == 1 + published
    assert_rows_equal(
        copy_feed().table("stat_revisions").select("revision_id"), [(1,), (2,)]
    )
