"""Bands that the marts use to bucket numeric columns into categories."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from operator import gt, lt

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when


@dataclass(frozen=True)
class Band:
    """Bucketing rule that labels a value by the first matching threshold. Thresholds are exclusive.

    Nulls match no threshold and get the ``otherwise`` label, so the result is never null.
    """

    source: str
    passes: Callable[[Column, int], Column]
    labels: Mapping[int, str]
    otherwise: str

    def label(self) -> Column:
        value = col(self.source)
        label_expr = lit(self.otherwise)
        for threshold, label in reversed(self.labels.items()):
            label_expr = when(self.passes(value, threshold), label).otherwise(
                label_expr
            )
        return label_expr


# Thresholds and (Spanish) labels for the published marts, keyed by output column name.
BANDS = {
    "obesity_category": Band("obesity_rate", gt, {25: "Alta", 15: "Media"}, "Baja"),
    "smoking_category": Band("smoking_rate", gt, {30: "Alta", 20: "Media"}, "Baja"),
    "screening_category": Band("screening_rate", gt, {60: "Alta", 30: "Media"}, "Baja"),
    "expenditure_category": Band(
        "healthcare_expenditure", gt, {5000: "Alto", 2000: "Medio"}, "Bajo"
    ),
    "diagnosis_age_category": Band(
        "average_diagnosis_age", lt, {50: "Temprana", 60: "Media"}, "Tardía"
    ),
    "obesidad": Band("obesity_rate", gt, {25: "Alta"}, "Normal"),
    "tabaquismo": Band("smoking_rate", gt, {30: "Alta"}, "Normal"),
}
BANDED_COLUMNS = tuple(dict.fromkeys(band.source for band in BANDS.values()))


def source_column(name: str) -> str:
    """Return the source column name for a band, or ``name`` itself for any other grouping column."""
    return BANDS[name].source if name in BANDS else name


def grouping_column(name: str) -> Column:
    """Return the label expression if ``name`` is a band, otherwise the column itself."""
    return BANDS[name].label().alias(name) if name in BANDS else col(name)
