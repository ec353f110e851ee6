"""Command-line interface. See ``python -m starloom --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starloom import models, plans, streaming
from starloom.operators.constraints import ConstraintViolation
from starloom.plans import builds, exports
from starloom.plans.ingest import RejectedFiles
from starloom.plans.maintenance import FACT_MEASURES
from starloom.session import build_session
from starloom.sources import catalog
from starloom.sources.warehouse import Warehouse
from starloom.streaming.feed import REPORTS
from starloom.streaming.runner import Pace

log = logging.getLogger("starloom")

SCHEMA_VERSIONS = {1: builds.VERSION_1, 2: builds.VERSION_2}
MAX_DISPLAY_ROWS = 50


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions that require exactly ``spark`` and ``data_dir``, keyed by ``<module>.<function>``."""
    jobs_by_name = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                required = [
                    p.name
                    for p in inspect.signature(function).parameters.values()
                    if p.default is p.empty
                ]
                if (
                    function.__module__ == module.__name__
                    and required == ["spark", "data_dir"]
                    and name[0] != "_"
                ):
                    jobs_by_name[f"{module_info.name}.{name}"] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 if the data fails validation, in which case the warehouse is unchanged."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except (ConstraintViolation, RejectedFiles) as error:
        log.error("Nothing was published: %s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Star schemas and marts for health statistics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    build = add_command("build", _build)
    split = add_command("split", _split)
    for subparser in (build, split):
        subparser.add_argument(
            "csv", help="a CSV file, a folder of them or a glob pattern"
        )
        subparser.add_argument(
            "--skip-rejected",
            action="store_true",
            help="go on without the files that are rejected",
        )
    build.add_argument(
        "--version",
        type=int,
        choices=SCHEMA_VERSIONS,
        default=1,
        help="the warehouse design (default: 1)",
    )
    build.add_argument(
        "--realign",
        action="store_true",
        help="follow headers that have the columns in another order",
    )

    sql = add_command("sql", _sql)
    register = add_command("register", _register)
    compact = add_command("compact", _compact)
    sql.add_argument("query")
    register.add_argument("database")
    unused = add_command("unused", _unused)
    drop = add_command("drop", _drop)
    unused.add_argument(
        "--keep-versions",
        type=int,
        default=1,
        metavar="N",
        help="spare the newest N (default: 1)",
    )
    for subparser in (build, split, sql, register, compact, unused, drop):
        subparser.add_argument(
            "--warehouse", required=True, help="the folder of the warehouse"
        )

    add_command("jobs", _list_jobs)
    run = add_command("run", _run)
    run.add_argument(
        "job", choices=jobs(), metavar="JOB", help="a name from the jobs command"
    )
    run.add_argument("--data", required=True, help="the folder of the input tables")
    run.add_argument("--warehouse", help="where a job that writes tables puts them")
    run.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a streaming job running, as in --every '5 minutes'",
    )
    for subparser in (sql, run):
        subparser.add_argument(
            "--output",
            help="write the result as Parquet to this new folder instead of showing it",
        )
    return parser


def _build(options: argparse.Namespace) -> None:
    """Rebuild the star schema and its marts from flat CSV files."""
    warehouse = _open_warehouse(options)
    schema_version = SCHEMA_VERSIONS[options.version]
    builds.build_from_files(
        options.csv,
        warehouse,
        schema_version,
        skip_rejected=options.skip_rejected,
        realign=options.realign,
    )


def _split(options: argparse.Namespace) -> None:
    """Export the region DataFrame from cleaned CSV files, and print the output folder."""
    print(
        exports.export_from_files(
            options.csv, _open_warehouse(options), skip_rejected=options.skip_rejected
        )
    )


def _sql(options: argparse.Namespace) -> None:
    """Query the published tables."""
    snapshot = _open_warehouse(options).snapshot()
    catalog.create_views(snapshot)
    for table in (REPORTS, FACT_MEASURES):
        if table.base.name in snapshot:
            table.read(snapshot).createOrReplaceTempView(table.name)
    _write_or_show(snapshot.spark.sql(options.query), options)


def _register(options: argparse.Namespace) -> None:
    """Register the published tables in a Spark catalog database, with statistics."""
    catalog.register_database(_open_warehouse(options), options.database)


def _compact(options: argparse.Namespace) -> None:
    """Compact the folders created by appends, and print the folders that are no longer in use."""
    warehouse = _open_warehouse(options)
    warehouse.compact()
    for folder in warehouse.unused_folders():
        print(folder)


def _unused(options: argparse.Namespace) -> None:
    """Print the manifests and folders that no retained version uses. Delete them only while no load is running."""
    for path in _open_warehouse(options).reclaim(options.keep_versions):
        print(path)


def _drop(options: argparse.Namespace) -> None:
    """Unpublish all tables, and print the manifests and folders that held them."""
    for path in _open_warehouse(options).drop():
        print(path)


def _list_jobs(_options: argparse.Namespace) -> None:
    """List the jobs available to the run command."""
    for name, job in jobs().items():
        print(f"{name:<40}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one job on a folder of input tables."""
    job = jobs()[options.job]
    job_kwargs = {}
    for flag, parameter, value in (
        ("--warehouse", "target", options.warehouse),
        ("--every", "pace", options.every and Pace(interval=options.every)),
    ):
        if value:
            if parameter not in inspect.signature(job).parameters:
                raise SystemExit(f"{options.job} does not take {flag}")
            job_kwargs[parameter] = value
    _write_or_show(job(build_session(), options.data, **job_kwargs), options)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
