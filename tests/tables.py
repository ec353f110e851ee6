"""Small input tables for the tests. All countries, figures and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom import schemas
from starloom.schemas import FLAT_COLUMNS, Field
from starloom.sources.named_csv import REQUIRED_COLUMNS

INPUT_TABLES = {
    table.name: table
    for table in (
        schemas.HEALTH_STATS,
        schemas.IMPORT_LINES,
        schemas.CLEAN_LINES,
        schemas.CLEAN_STATS,
        schemas.STAT_REVISIONS,
        *schemas.STORED_TABLES,
    )
}
FLAT_HEADER = ",".join(FLAT_COLUMNS)
EXPORT_HEADER = ",".join(REQUIRED_COLUMNS)

# Keep cardinality low so that combinations repeat. The first value is the default; the rest are spelling
# variants, values at or near bucket boundaries, data entry errors and the limits of the column's type.
SAMPLE_VALUES = {
    "country": [
        "Arland",
        "ARLAND",
        "Arland ",
        "",
        'Bel, "Upper"',
        "Cor\n(main)",
        "D\\vale",
        "Éland",
        "É" * 100,
    ],
    "region": ["Europe", "Asia", "europe", ""],
    "hdi_category": ["High", "Low", "Very High"],
    "population": [20_000, 9_000_000_000],
    "screening_rate": ["45", "30", "60.01"],
    "median_age": [30, 41],
    "urbanization_rate": ["50", "50.01"],
    "healthcare_expenditure": ["2000", "5000.01", "99999999.99"],
    "gdp_per_capita": ["1000"],
    "obesity_rate": ["25.01", "25", "15"],
    "smoking_rate": ["30", "30.01", "20"],
    "alcohol_consumption": ["5", "0"],
    "physical_activity_rate": ["40"],
    "family_history_rate": ["10"],
    "breastfeeding_rate": ["60", "61"],
    "average_diagnosis_age": [55, 49, 50, 60],
    "survival_rate": ["80", "80.01", "-1", "-0.01", "99.5"],
    "access_to_care": ["70", "71"],
    "education_level": ["Primary", "primary", "None", ""],
    "women_population": [10_000, 0, 30_000],
    "breast_cancer_cases": [10, 0, 3, 2**31 - 1],
    "breast_cancer_deaths": [2, 0, 11, 2**31 - 1],
    "cases_per_100k": ["100", "100.01", "100.02", "99999.99"],
    "deaths_per_100k": ["20", "6.66", "6.65"],
    "mortality_rate": ["20", "20.01", "66.67", "999.99"],
}
MALFORMED_LINES = [
    "",
    "Arland,Europe",
    '"Arland,Europe',
    'Ar"land' + "," * 24,
    "," * 25,
    FLAT_HEADER,
]
EDGE_CASE_FIELDS = [
    '""',
    "31.0",
    " 7 ",
    '"7"',
    "1235e-2",
    ".5",
    "999.995",
    "NaN",
    "2147483648",
    "x" * 101,
]
EXPORT_FIELDS = [
    "12",
    "12.0",
    " 7",
    "1e7",
    "-0.0001",
    "NA",
    '"null"',
    "",
    "EUROPE",
    '"a,""b"""',
    str(2**63),
]


def report(**overrides: object) -> dict:
    """Build a complete report row from default values and column overrides."""
    return {column: values[0] for column, values in SAMPLE_VALUES.items()} | overrides


def make_revision(
    revision_id: int, fact_id: int, day: int = 1, **overrides: object
) -> dict:
    """Build a revision issued and received on the given day of January 2024."""
    issued_at = datetime(2024, 1, day)
    timestamps = {"issued_at": issued_at, "received_at": issued_at}
    return (
        report(revision_id=revision_id, fact_id=fact_id, withdrawn=False, **timestamps)
        | overrides
    )


def csv_line(row: Mapping[str, object], **raw: str) -> str:
    """Format a report as a flat-file CSV line. Values in ``raw`` override fields and are written unescaped."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if value == "" or set(text) & set('",\r\n')
            else text
        )

    return ",".join(
        raw.get(column, format_field(row[column])) for column in FLAT_COLUMNS
    )


def make_line_rows(*files: Sequence[str]) -> list[dict]:
    """Flatten files, each a list of lines, into one row per line. File IDs are sequential from 1."""
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files, start=1)
        for line_no, text in enumerate(lines, start=1)
    ]


def write_tables(data_dir: Path, parts: int = 1, **tables: Sequence[Mapping]) -> str:
    """Write each input table as ``parts`` Parquet files. Tables omitted from ``tables`` are written empty."""
    for name in INPUT_TABLES:
        for part in range(parts):
            append_input_file(data_dir, name, tables.get(name, [])[part::parts])
    return str(data_dir)


def append_input_file(data_dir: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Append a Parquet file to an input table. Columns missing from a row are written as null."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    columns = {
        f.name: _to_arrow_array(f, (row.get(f.name) for row in rows))
        for f in INPUT_TABLES[table_name].fields
    }
    pq.write_table(
        pa.table(columns), table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, duplicate rows, duplicate keys, ties and orphaned foreign keys."""
    rng = random.Random(seed)
    reports = [_make_random_report(rng) for _ in range(300)]
    return {
        "health_stats": [*reports, *reports[:10], *[report()] * 150, {}, {}],
        "import_lines": _make_edge_case_flat_files(rng),
        "clean_lines": _make_edge_case_export_files(rng),
        "clean_stats": _make_edge_case_clean_rows(rng),
        "stat_revisions": _make_edge_case_revisions(rng),
        **_make_edge_case_star(rng),
    }


def _make_random_report(rng: random.Random) -> dict:
    return {
        column: None if rng.random() < 0.04 else rng.choice(values)
        for column, values in SAMPLE_VALUES.items()
    }


def _make_edge_case_flat_files(rng: random.Random) -> list[dict]:
    def make_report_with_country() -> dict:
        return _make_random_report(rng) | {
            "country": rng.choice(SAMPLE_VALUES["country"])
        }

    valid_lines = [csv_line(make_report_with_country()) for _ in range(120)]
    edge_case_lines = [
        csv_line(report(), **{c: text})
        for c in ("country", "median_age", "survival_rate")
        for text in EDGE_CASE_FIELDS
    ]
    swapped_header = ",".join(
        [" Region", '"COUNTRY"', "hdi", "", *FLAT_COLUMNS[4:], "note"]
    )
    line_rows = make_line_rows(
        [FLAT_HEADER, *valid_lines, valid_lines[0]],
        [swapped_header, *valid_lines[:20], csv_line(report(country=None)), "," * 24],
        ["country,region", *valid_lines[:5], *MALFORMED_LINES],
        ['"country', *edge_case_lines],
        [FLAT_HEADER],
        [
            ",".join(reversed(FLAT_COLUMNS)),
            ",".join(reversed(csv_line(report()).split(","))),
        ],
        [FLAT_HEADER, *edge_case_lines],
        [FLAT_HEADER, *reversed(edge_case_lines)],
    )
    return [*line_rows, {"file_id": 9, "line_no": 4, "line_text": valid_lines[1]}]


def _make_edge_case_export_files(rng: random.Random) -> list[dict]:
    def make_records(num_fields: int, values: Sequence[str]) -> list[str]:
        return [",".join(rng.choices(values, k=num_fields)) for _ in range(25)]

    reordered_header = ",".join(['"NOTE"', *reversed(REQUIRED_COLUMNS), "REGION", ""])
    return make_line_rows(
        [EXPORT_HEADER, *make_records(9, EXPORT_FIELDS), "", "  ", "ASIA,1"],
        [reordered_header, *make_records(12, EXPORT_FIELDS[:8])],
        [
            EXPORT_HEADER,
            *make_records(9, ["1", " -2 "]),
            ",".join([str(2**63), *"12345678"]),
        ],
        [EXPORT_HEADER],
        [EXPORT_HEADER.lower(), *make_records(9, EXPORT_FIELDS)],
        [EXPORT_HEADER, *make_records(10, EXPORT_FIELDS)],
        [EXPORT_HEADER, 'ASIA,"1'],
    )


def _make_edge_case_clean_rows(rng: random.Random) -> list[dict]:
    values_by_type = {
        "double": [*[12.5, 1e7, 1e-5, 101.0] * 4, float("nan"), None],
        "int": [*[0, 7] * 5, None],
        "string": [
            "EUROPE",
            "OCEANIA",
            " Asia ",
            "aſia",
            "",
            None,
            "x" * 255,
            "x" * 256,
        ],
    }
    return [
        {
            f.name: rng.choice(values_by_type[f.type])
            for f in schemas.CLEAN_STATS.fields[1:]
        }
        | {"line_no": line_no}
        for line_no in rng.sample(range(-5, 1000), 150)
    ]


def _make_edge_case_revisions(rng: random.Random) -> list[dict]:
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    revisions = []
    for revision_id in range(1, 201):
        issued_at = (
            datetime(2024, 3, 31)
            + rng.choice([0, 1, 2, 90, 200]) * day
            - rng.choice([0, 1]) * microsecond
        )
        revisions.append(
            _make_random_report(rng)
            | {
                "revision_id": revision_id,
                "fact_id": rng.choice(
                    [7, rng.randrange(40, 120), rng.randrange(5) << 20]
                ),
                "issued_at": issued_at,
                "received_at": issued_at
                + rng.choice([-microsecond, day, day + microsecond, 100 * day]),
                "withdrawn": rng.random() < 0.2,
                "year": rng.choice([None, 2022, 2023]),
            }
        )
    return rng.sample([*revisions, *revisions[:30]], 230)


def _make_edge_case_star(rng: random.Random) -> dict[str, list[dict]]:
    tables = {}
    for key, table in schemas.STORED_DIMENSIONS.items():
        dimension_rows = [
            report(),
            report(),
            {},
            {},
            *(_make_random_report(rng) for _ in range(6)),
        ]
        tables[table.name] = [
            row | {key: 2 * index, "country_name": row.get("country")}
            for index, row in enumerate(dimension_rows, start=1)
        ]
    facts = [
        _make_random_report(rng)
        | {
            key: rng.choice([*[2] * 6, *range(4, 20, 2), 21, None])
            for key in schemas.DIMENSION_KEYS
        }
        | {
            "fact_id": rng.randrange(80),
            "year": rng.choice([None, 2019, 2021, 2022, 2023]),
        }
        for _ in range(250)
    ]
    return tables | {"stored_facts": [*facts, *facts[:10], *[report(fact_id=500)] * 2]}


def _to_arrow_array(field: Field, values: Iterable) -> pa.Array:
    if field.type.startswith("decimal"):
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(decimals, pa.decimal128(*field.type_parameters))
    arrow_aliases = {
        "int": "int32",
        "bigint": "int64",
        "timestamp_ntz": "timestamp[us]",
    }
    return pa.array(
        list(values),
        pa.type_for_alias(arrow_aliases.get(field.type, field.storage_type)),
    )
