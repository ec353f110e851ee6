"""End-to-end CLI tests, from CSV files on disk to published tables. The malformed files are synthetic."""

import re
from pathlib import Path

import pytest

from starloom import cli
from tests.compare import assert_rows_equal
from tests.tables import EXPORT_HEADER, FLAT_HEADER, csv_line, report


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def delivery(tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    return input_dir


def test_build_fails_on_malformed_file_unless_skip_rejected_is_set(
    spark, delivery, warehouse, caplog, capsys
):
    header = FLAT_HEADER.replace(
        "breast_cancer_cases,breast_cancer_deaths",
        "Breast_Cancer_Deaths,Breast_Cancer_Cases",
    )
    (delivery / "swapped.csv").write_text(
        f"{header}\r{csv_line(report(breast_cancer_deaths=4321))}\r"
    )
    (delivery / "western.csv").write_text(
        f"{FLAT_HEADER}\n{csv_line(report(country='Éland'))}", encoding="latin-1"
    )
    (delivery / "torn.csv").write_text(
        f"{FLAT_HEADER}\n{csv_line(report())}\nArland,Eur"
    )
    warehouse_args = ["--warehouse", warehouse.root]

    assert cli.main(["build", str(delivery), *warehouse_args]) == 1
    assert "torn.csv" in caplog.text
    assert warehouse.snapshot().version == 0

    assert (
        cli.main(
            [
                "build",
                str(delivery),
                "--version",
                "2",
                "--skip-rejected",
                "--realign",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "sql",
                "SELECT max(casos_totales) FROM mv_mortality_analysis",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert "4321" in capsys.readouterr().out
    assert cli.main(["register", "from_cli", *warehouse_args]) == 0
    assert_rows_equal(
        spark.sql("SELECT year, breast_cancer_cases FROM from_cli.fact_breast_cancer"),
        [(2023, 4321)],
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_split_preserves_row_order_and_overwrites_previous_export(
    delivery, warehouse, capsys
):
    def run_split(records):
        (delivery / "clean.csv").write_text("\n".join([EXPORT_HEADER, *records]))
        assert cli.main(["split", str(delivery), "--warehouse", warehouse.root]) == 0
        return capsys.readouterr().out.strip()

    previous_dir = run_split(["EUROPE,1,2"])
    export_dir = run_split([f"ASIA,{number},2e7" for number in range(50)])
    assert export_dir == previous_dir == f"{warehouse.root}/region_csv"
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(export_dir.removeprefix("file:")).rglob("part-*"))
    ]
    assert {part[0] for part in parts} == {",REGION,URBANIZATION_RATE,GDP_PER_CAPITA"}
    assert [line for part in parts for line in part[1:]] == [
        f"{n},3,{n}.0,20000000.0" for n in range(50)
    ]
    for command in ("compact", "unused", "drop"):
        assert cli.main([command, "--warehouse", warehouse.root]) == 0
        # This process wrote the previous export, so it cleans it up when asked to list unused directories.
        assert capsys.readouterr().out.count("/_exports/") == (command == "compact")
    assert warehouse.snapshot().table_names == []


def test_listed_jobs_can_be_run(spark, sample_dir, tmp_path, warehouse, capsys):
    assert cli.main(["jobs"]) == 0
    assert "marts.overview" in capsys.readouterr().out
    output_dir = str(tmp_path / "result")
    cli.main(
        [
            "run",
            "marts.overview",
            "--data",
            sample_dir,
            "--warehouse",
            warehouse.root,
            "--output",
            output_dir,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output_dir), warehouse.table("mv_bc_overview").collect()
    )


def test_documented_jobs_match_registered_jobs():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert set(re.findall(r"`(\w+\.\w+)`", guide)) == set(cli.jobs())


def test_batch_job_rejects_trigger_interval(sample_dir):
    with pytest.raises(SystemExit, match="does not take --every"):
        cli.main(["run", "marts.overview", "--data", sample_dir, "--every", "1 minute"])
