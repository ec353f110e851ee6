"""Exact rounding and plain decimal formatting of numbers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, nanvl, when

# At least one decimal place, plus enough optional digits for the smallest double.
_PLAIN_FORMAT = "0.0" + "#" * 339


def rounded_ratio(numerator: Column, denominator: Column, sql_type: str) -> Column:
    """Divide and round to two decimal places, half away from zero. Return null unless the denominator is positive.

    Spark's decimal division and ``avg`` already round their result, so rounding again turns a mean
    of 1.004999996 into 1.01. Integer division of the doubled numerator avoids this double rounding.
    """
    dividend = numerator.cast("decimal(32,2)")
    divisor = denominator.cast("decimal(32,0)")
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    hundredths = call_function("div", dividend * 200 + rounding_offset, divisor * 2)
    return when(divisor > 0, hundredths * Decimal("0.01")).cast(sql_type)


def nan_as_null(value: Column | str) -> Column:
    return nanvl(value, lit(None))


def format_plain_decimal(value: Column) -> Column:
    """Format a double without scientific notation, with enough digits to round-trip."""
    text = value.cast("string")
    return when(
        text.contains("E"), call_function("format_number", value, lit(_PLAIN_FORMAT))
    ).otherwise(text)
