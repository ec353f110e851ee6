"""String helpers for building name lists and normalising names for comparison."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, pandas_udf, translate, trim, when


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def tidied(text: Column | str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)


def normalise_and_lowercase(text: Column | str, form: str) -> Column:
    """Apply Unicode normalisation and locale-independent lowercasing.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF. Apply it to distinct names,
    not to every row.
    """

    @pandas_udf("string")
    def normalise(texts):
        return texts.str.normalize(form).str.lower()

    return normalise(text)
