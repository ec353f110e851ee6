"""Compare the strict CSV reader with a character-by-character reference parser. The corrupted lines are synthetic."""

import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.schemas import FLAT_COLUMNS, FLAT_FIELDS, IMPORT_LINES
from starloom.sources import flat_csv
from tests.compare import assert_rows_equal
from tests.tables import FLAT_HEADER, csv_line, make_line_rows, report


def reference_split_line(line):
    """Split a CSV line into fields, or return None if it is malformed. Unquoted empty fields become None."""
    tokens, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            tokens.append("")
        else:
            tokens[-1] += character
    fields = []
    for token in tokens:
        if not set(token) & set('"\r\n'):
            fields.append(token or None)
        elif (
            len(token) > 1
            and token[0] == token[-1] == '"'
            and '"' not in token[1:-1].replace('""', "")
        ):
            fields.append(token[1:-1].replace('""', '"'))
        else:
            return None
    return fields


def reference_parse_field(text, field):
    """Parse a field and return (value, error), where error is None for a valid field."""
    if text is None:
        return None, None
    if field.max_length:
        return text, "too_long" if len(text) > field.max_length else None
    if field.type.endswith("int"):
        if not re.fullmatch(r" *[+-]?[0-9]+ *", text):
            return None, "not_a_number"
        limit = 2 ** (63 if field.type == "bigint" else 31)
        return int(text), None if -limit <= int(text) < limit else "out_of_range"
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None, "not_a_number"
    if abs(float(text)) > 1e12:
        return None, "out_of_range"
    value = Decimal(text if float(text) else 0).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return value, (
        None if abs(value) < 10 ** (field.type_parameters[0] - 2) else "out_of_range"
    )


def assert_matches_reference_parser(spark, records):
    expected_valid = []
    expected_quarantined = []
    expected_errors = []
    for line_no, line in enumerate(records, start=2):
        raw_fields = reference_split_line(line) or []
        parsed_fields = [
            reference_parse_field(text, field)
            for text, field in zip(raw_fields, FLAT_FIELDS)
        ]
        line_errors = [
            (i + 1, FLAT_COLUMNS[i], error, raw_fields[i])
            for i, (_, error) in enumerate(parsed_fields)
            if error
        ]
        if len(raw_fields) != len(FLAT_FIELDS):
            line_errors = [(0, None, "shape", line)]
        expected_errors += [(1, line_no, *error) for error in line_errors]
        if line_errors:
            expected_quarantined.append((1, line_no, line))
        else:
            expected_valid.append((1, line_no, *(value for value, _ in parsed_fields)))
    lines_df = spark.createDataFrame(
        make_line_rows([FLAT_HEADER, *records]), IMPORT_LINES.ddl
    )
    valid_df, quarantined_df = flat_csv.split_records(lines_df)
    assert_rows_equal(valid_df, expected_valid)
    assert_rows_equal(quarantined_df, expected_quarantined)
    assert_rows_equal(flat_csv.find_field_errors(lines_df), expected_errors)


def test_numeric_syntax_and_range_edge_cases(spark):
    raw_values = [
        *[
            "12.345",
            "-12.345",
            "12.3449999999999999999999999999999999999999999",
            "0.005",
            "-0.004",
            "12.",
            ".5",
            ".",
        ],
        *[
            "999.994",
            "999.995",
            "-999.995",
            "99999999.995",
            "1235e-2",
            "1010e-2",
            "1E+2",
            "1e",
            "1e3",
            "0e999999999",
        ],
        *[
            "1e-999999999",
            "1e999999999",
            "1e99999999999999999999",
            "0." + "0" * 50 + "1e52",
            "0" * 60 + "7",
        ],
        *[
            "2147483647",
            "2147483648",
            "-2147483648",
            "-2147483649",
            str(2**63 - 1),
            str(2**63),
            str(-(2**63)),
        ],
        *[
            "+7",
            " 7 ",
            '" 7"',
            "\t7",
            "7 7",
            "- 7",
            '""',
            " ",
            "31.0",
            "NaN",
            "Infinity",
            "7d",
            "0x7",
            "٧",
            '"1,000"',
        ],
    ]
    columns = ["population", "median_age", "gdp_per_capita", "mortality_rate"]
    assert_matches_reference_parser(
        spark,
        [
            csv_line(report(), **{column: text})
            for column in columns
            for text in raw_values
        ],
    )


def test_preserves_text_exactly(spark):
    names = [
        "",
        " ",
        " a ",
        '"',
        '""',
        '"a"',
        'a"',
        "a,b",
        "a\\",
        '\\"',
        "\\N",
        "a\nb",
        "a\r\nb",
        "\r",
        "#a",
        "\0",
    ]
    names += [
        "\N{BOM}a",
        "null",
        "𝔘" * 100,
        "𝔘" * 101,
        '"' * 100,
        '"' * 101,
        "?" * 100,
        "?" * 101,
        'x"' * 200_000,
    ]
    names += [chr(0xFFFF), f"?{chr(0xFFFF)}?", "the next record", '\0"\0']
    records = [
        csv_line(report(**{column: name}))
        for column in ("country", "education_level")
        for name in names
    ]
    assert_matches_reference_parser(spark, records)


FIELD_TEXTS = st.one_of(
    st.text('0123456789.eE+- "', max_size=7),
    st.text('a,"\\\n\r é', max_size=5),
    st.text(max_size=22).map(lambda text: '"' + text.replace('"', '""') + '"'),
)
CHANGED_FIELDS = st.dictionaries(
    st.sampled_from(FLAT_COLUMNS[:6] + FLAT_COLUMNS[-1:]), FIELD_TEXTS, max_size=2
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(CHANGED_FIELDS, min_size=200, max_size=200))
def test_fuzzed_records_match_reference_parser(spark, changes):
    assert_matches_reference_parser(
        spark, [csv_line(report(), **overrides) for overrides in changes]
    )


@pytest.mark.parametrize(
    ("country", "accepted"),
    [
        ("Arland", (True, True)),
        ('""', (True, True)),
        ("", (True, False)),
        ('"', (False, False)),
    ],
)
def test_only_version_2_rejects_a_null_country(spark, country, accepted):
    lines_df = spark.createDataFrame(
        make_line_rows(["any header", csv_line(report(), country=country)]),
        IMPORT_LINES.ddl,
    )
    assert_rows_equal(
        flat_csv.validate_flat_files(lines_df).select("accepted_v1", "accepted_v2"),
        [accepted],
    )
