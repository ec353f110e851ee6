"""Column expressions for splitting CSV lines and validating their fields.

Spark's CSV reader repairs stray quotes and cannot report which field of a record is invalid, so
strict loads validate each line against these rules before Spark parses it:

- Fields are comma-separated. A field either contains no comma, quote or line break, or is enclosed
  in double quotes with inner quotes escaped by doubling. Any other line is malformed.
- An integer is digits with an optional sign. Other numbers may also have a fraction and an exponent.
  Both allow leading and trailing spaces.

The patterns use possessive quantifiers, so matching takes linear time and cannot overflow the stack.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from starloom.schemas import Field

UNQUOTED_FIELD_PATTERN = r'[^",\r\n]*+'
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
FIELD_PATTERN = f"(?>{QUOTED_FIELD_PATTERN}|{UNQUOTED_FIELD_PATTERN})"
INTEGER_PATTERN = r" *+[+-]?\d++ *+"
NUMBER_PATTERN = r" *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"

# Maximum number of digits guaranteed to fit in each integer type.
INTEGER_DIGITS = {"int": 9, "bigint": 18}

# Casting a string such as 1e-999999999 to decimal expands it digit by digit, so only magnitudes within
# these bounds are cast. Smaller values round to zero, and larger ones overflow every decimal type.
SMALLEST_DECIMAL, LARGEST_DECIMAL = 1e-3, 1e38


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_well_formed(line: Column) -> Column:
    return matches(line, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+")


def has_field_count(line: Column, count: int) -> Column:
    """Check whether the line is well formed and has exactly ``count`` fields."""
    return matches(line, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{count - 1}}}+")


def split_raw_fields(line: Column) -> Column:
    """Split a well-formed line into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),")
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquoted(raw: Column) -> Column:
    """Strip a field's enclosing quotes and unescape its inner quotes."""
    return when(raw.startswith('"'), regexp_replace(raw, r'\A"|"("?)', "$1")).otherwise(
        raw
    )


def parse_header(line: Column) -> Column:
    """Parse a header line into unquoted fields, or return null if it is malformed."""
    return when(is_well_formed(line), transform(split_raw_fields(line), unquoted))


def parse_fields(line: Column) -> Column:
    """Parse a well-formed line into unquoted fields. Empty fields become null unless they were quoted."""
    return transform(split_raw_fields(line), lambda raw: when(raw != "", unquoted(raw)))


def fault(text: Column, field: Field) -> Column:
    """Return the validation error code for an unquoted value, or null if it is valid. Nulls are always valid."""
    if field.max_length:
        return when(length(text) > field.max_length, "too_long")
    in_range = text.try_cast(field.type).isNotNull()
    if field.type not in INTEGER_DIGITS:
        magnitude = F.abs(text.try_cast("double"))
        in_range = (
            when(magnitude < SMALLEST_DECIMAL, True)
            .when(magnitude < LARGEST_DECIMAL, in_range)
            .otherwise(False)
        )
    is_number = matches(
        text, INTEGER_PATTERN if field.type in INTEGER_DIGITS else NUMBER_PATTERN
    )
    return when(~is_number, "not_a_number").when(
        text.isNotNull() & ~in_range, "out_of_range"
    )


def passes_fast_validation(line: Column, fields: Sequence[Field]) -> Column:
    """Check whether every field in the line uses a common format that is known to be valid.

    A line that fails this check may still be valid, for instance with an exponent or leading zeros.
    """
    return matches(
        concat(line, lit(",")),
        "".join(f"(?>(?:{_common_field_patterns(field)}),)" for field in fields),
    )


def _common_field_patterns(field: Field) -> str:
    """Build a regex alternation of valid formats for a field, most common first."""
    if field.max_length:
        length_quantifier = f"{{0,{field.max_length}}}+"
        return rf'[^",\r\n]{length_quantifier}|"[^"]{length_quantifier}"|"(?:[^"]|""){length_quantifier}"'
    if field.type in INTEGER_DIGITS:
        digits = rf"\d{{1,{INTEGER_DIGITS[field.type]}}}+"
    else:
        precision, scale = field.type_parameters
        # Exclude fractions that round up to the next integer, since the carry could overflow the precision.
        digits = rf"\d{{1,{precision - scale}}}+(?:\.(?!{'9' * scale}[5-9])\d*+)?+"
    empty, padded = "", f" *+[+-]?{digits} *+"
    return "|".join([digits, empty, padded, f'"{padded}"'])
