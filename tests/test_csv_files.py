"""Tests for reading and writing CSV files on disk. The malformed files are synthetic."""

import gzip
from itertools import cycle
from pathlib import Path
from unittest.mock import Mock

import pytest

from starloom.schemas import CLEAN_LINES, HEALTH_STATS
from starloom.sources import flat_csv, named_csv
from starloom.sources.csv_lines import read_csv_lines
from starloom.sources.indexed_csv import write_indexed_csv
from starloom.sources.inputs import read_table
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import EXPORT_HEADER, FLAT_HEADER, csv_line, make_line_rows


@pytest.mark.parametrize("ends", [["\n"], ["\r\n"], ["\r"], ["\r", "\r\n", "\n"]])
def test_records_stay_intact_across_input_splits(
    spark, scratch, tmp_path, configure, ends
):
    configure("spark.sql.files.maxPartitionBytes", "97")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    templates = [
        "plain,{}",
        '"two\nlines",{}',
        '"a ""quoted""\n\n""wörd""",{}',
        '"x\ry","z\r\n{}"',
        "",
    ]
    records = [templates[i % 5].format(i) for i in range(119)]
    terminated_records = (
        record + line_ending for record, line_ending in zip(records[:-1], cycle(ends))
    )
    (tmp_path / "a.csv").write_bytes(
        "".join([*terminated_records, records[-1]]).encode()
    )
    lines_df = read_csv_lines(spark, str(tmp_path), scratch).lines
    assert_rows_equal(
        lines_df,
        [(1, line_no, record) for line_no, record in enumerate(records, start=1)],
    )


def test_reads_quoted_field_with_many_line_breaks(spark, scratch, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "30000")
    record = '1,"' + "".join(f"{i}\n" for i in range(20_000)) + '"'
    (tmp_path / "a.csv").write_text(f"id,note\n{record}\n2,x\n")
    assert_rows_equal(
        read_csv_lines(spark, str(tmp_path), scratch).lines,
        [(1, 1, "id,note"), (1, 2, record), (1, 3, "2,x")],
    )


def test_assigns_file_ids_in_path_order_and_handles_gzip_and_bom(
    spark, scratch, tmp_path
):
    (tmp_path / "b.csv").write_text("\N{BOM}second\n\n", encoding="utf-8")
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"first\n"))
    result = read_csv_lines(spark, str(tmp_path), scratch)
    assert_rows_equal(result.lines, [(1, 1, "first"), (2, 1, "second"), (2, 2, "")])
    assert {row.file_id: Path(row.path).name for row in result.files.collect()} == {
        1: "a.csv.gz",
        2: "b.csv",
    }


def test_rejects_only_unreadable_files_and_reports_reason(
    spark, scratch, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "9")
    contents = [
        b"sound\n",
        b'a\n"open\nb\nc\n',
        b'a\nb\nc\nd\ne\nf\n5" disk\n7" disk\n',
        b'"a"b\n',
    ]
    contents += [b"a\n\xc9land\n", b'x"y\n\xc9land\n']
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content)
    result = read_csv_lines(spark, str(tmp_path), scratch)
    expected = [
        (1, "read", None),
        (2, "malformed", 2),
        (3, "malformed", 7),
        (4, "malformed", 1),
    ]
    expected += [(5, "encoding", 2), (6, "encoding", 1)]
    assert_rows_equal(result.files.drop("path"), expected)
    assert_rows_equal(
        result.lines,
        [(1, 1, "sound"), *((file_id, 0, None) for file_id in range(2, 7))],
    )
    assert_rows_equal(
        flat_csv.validate_flat_files(result.lines)
        .filter("accepted_v1")
        .select("file_id"),
        [(1,)],
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_shuffles_only_records_spanning_split_boundaries(
    spark, scratch, tmp_path, monkeypatch, capsys
):
    (tmp_path / "a.csv").write_text("a\nb\n")
    monkeypatch.setattr(scratch, "keep", Mock(wraps=scratch.keep))
    lines_df = read_csv_lines(spark, str(tmp_path), scratch).lines
    for df in (lines_df, *(call.args[0] for call in scratch.keep.call_args_list)):
        df.explain()
        _, exchange, upstream_plan = capsys.readouterr().out.partition("Exchange")
        assert not exchange or "IsNotNull(part)" in upstream_plan


def test_flat_files_round_trip(spark, scratch, awkward_dir, tmp_path):
    records = map(csv_line, read_table(spark, awkward_dir, HEALTH_STATS).collect())
    (tmp_path / "flat.csv").write_text(
        "\n".join([FLAT_HEADER, *records]), encoding="utf-8"
    )
    valid_df, _ = flat_csv.split_records(
        read_csv_lines(spark, str(tmp_path), scratch).lines
    )
    assert_matches_sql(
        valid_df.drop("file_id", "line_no"), awkward_dir, "FROM health_stats"
    )


def test_indexed_export_has_an_unnamed_index_empty_nulls_and_no_exponent(
    spark, tmp_path
):
    rows = [(0, 2, 12345678.0), (1, 0, None), (2, None, float("nan"))]
    df = spark.createDataFrame(
        rows, "row_index bigint, region int, gdp_per_capita double"
    ).coalesce(1)
    write_indexed_csv(df, str(tmp_path / "export"))
    (part_file,) = (tmp_path / "export").glob("part-*")
    assert (
        part_file.read_text() == ",REGION,GDP_PER_CAPITA\n0,2,12345678.0\n1,0,\n2,,\n"
    )


def test_schema_inference_widens_types_across_usable_files(spark):
    line_rows = make_line_rows(
        [
            f"{EXPORT_HEADER},BREAST_CANCER_CASES",
            "ASIA,1,2,3,4,5,6,9007199254740993,8,ignored",
        ],
        [EXPORT_HEADER, "EUROPE,1.5,NA,3,PRIMARY,5,6,7,8"],
        [EXPORT_HEADER],
        ["REGION,ACCESS_TO_CARE", "ASIA,unusable"],
    )
    lines_df = spark.createDataFrame(line_rows, CLEAN_LINES.ddl)
    records_df = named_csv.read_inferred(
        lines_df, named_csv.describe_files(lines_df)
    ).drop("file_id", "line_no")
    assert [dtype for _, dtype in records_df.dtypes] == [
        "string",
        "double",
        "double",
        "bigint",
        "string",
        *["bigint"] * 4,
    ]
    expected = [
        ("ASIA", 1.0, 2.0, 3, "4", 5, 6, 9007199254740993, 8),
        ("EUROPE", 1.5, None, 3, "PRIMARY", 5, 6, 7, 8),
    ]
    assert_rows_equal(records_df, expected)
