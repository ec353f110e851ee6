import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from starloom.functions.bands import BANDS
from starloom.functions.numbers import nan_as_null, format_plain_decimal, rounded_ratio
from starloom.functions.regions import region_code
from starloom.functions.text import normalise_and_lowercase, tidied


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression for each value of a single input column."""

    def evaluate_expression(expression, schema, values):
        df = spark.createDataFrame([(value,) for value in values], schema)
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


@pytest.mark.parametrize(
    ("name", "labels"),
    [
        (
            "obesity_category",
            {
                None: "Baja",
                "15": "Baja",
                "15.01": "Media",
                "25": "Media",
                "25.01": "Alta",
            },
        ),
        (
            "smoking_category",
            {
                None: "Baja",
                "20": "Baja",
                "20.01": "Media",
                "30": "Media",
                "30.01": "Alta",
            },
        ),
        (
            "screening_category",
            {
                None: "Baja",
                "30": "Baja",
                "30.01": "Media",
                "60": "Media",
                "60.01": "Alta",
            },
        ),
        (
            "expenditure_category",
            {
                None: "Bajo",
                "2000": "Bajo",
                "2001": "Medio",
                "5000": "Medio",
                "5001": "Alto",
            },
        ),
        (
            "diagnosis_age_category",
            {
                "49": "Temprana",
                "50": "Media",
                "59": "Media",
                "60": "Tardía",
                None: "Tardía",
            },
        ),
        ("obesidad", {None: "Normal", "25": "Normal", "25.01": "Alta"}),
        ("tabaquismo", {None: "Normal", "30": "Normal", "30.01": "Alta"}),
    ],
)
def test_band_thresholds_are_exclusive_and_null_gets_fallback_label(
    evaluate, name, labels
):
    values = [text and Decimal(text) for text in labels]
    assert evaluate(
        BANDS[name].label(), f"{BANDS[name].source} decimal(10,2)", values
    ) == list(labels.values())


def test_region_code_requires_exact_name_match(evaluate):
    known = ["NORTH AMERICA", "EUROPE", "ASIA", "SOUTH AMERICA", "AFRICA", "OCEANIA"]
    unknown = ["Europe", " ASIA", "", "ARCTIC", None]
    assert evaluate(region_code("region"), "region string", known + unknown) == [
        1,
        2,
        3,
        4,
        5,
        6,
        0,
        0,
        0,
        0,
        0,
    ]


def test_ratio_is_rounded_once_and_half_away_from_zero(evaluate):
    rng = random.Random(1)
    pairs = [
        (201, 2),
        (-201, 2),
        (0, 5),
        (301_499_999, 3_000_000),
        (10**18 + 1, 2 * 10**12),
    ]
    pairs += [(rng.randint(-(10**6), 10**6), rng.randint(1, 40)) for _ in range(500)]
    magnitudes = [
        int(Fraction(abs(hundredths), count) + Fraction(1, 2))
        for hundredths, count in pairs
    ]
    expected = [
        Decimal(magnitude).copy_sign(pair[0]) / 100
        for magnitude, pair in zip(magnitudes, pairs)
    ]
    values = [(Decimal(hundredths) / 100, count) for hundredths, count in pairs] + [
        (Decimal(1), 0),
        (None, 1),
    ]
    ratio = rounded_ratio(col("pair.total"), col("pair.count"), "decimal(20,2)")
    assert evaluate(
        ratio, "pair struct<total decimal(28,2), count bigint>", values
    ) == [*expected, None, None]


def test_plain_decimal_format_is_lossless_and_has_no_exponent(evaluate):
    rng = random.Random(2)
    typical_cases = {
        12345678.0: "12345678.0",
        -0.00012: "-0.00012",
        2.5: "2.5",
        0.0: "0.0",
        None: None,
    }
    extreme_values = [
        5e-324,
        1.7976931348623157e308,
        *(rng.uniform(-1, 1) * 10.0**power for power in range(-60, 60)),
    ]
    formatted = evaluate(
        format_plain_decimal(col("x")), "x double", [*typical_cases, *extreme_values]
    )
    assert formatted[: len(typical_cases)] == list(typical_cases.values())
    assert [float(text) for text in formatted[len(typical_cases) :]] == extreme_values
    assert "E" not in "".join(formatted[len(typical_cases) :])


def test_nan_becomes_null(evaluate):
    assert evaluate(nan_as_null("x"), "x double", [float("nan"), None, 1.5]) == [
        None,
        None,
        1.5,
    ]


def test_trim_and_uppercase_affect_only_spaces_and_ascii_letters(evaluate):
    assert evaluate(tidied("x"), "x string", [" asia ", "\tasia", "aſía"]) == [
        "ASIA",
        "\tASIA",
        "AſíA",
    ]


def test_normalised_names_match_across_case_and_unicode_form(evaluate):
    names = ["ÉLAND", "E\N{COMBINING ACUTE ACCENT}land", None]
    assert evaluate(normalise_and_lowercase("x", "NFC"), "x string", names) == [
        "éland",
        "éland",
        None,
    ]
