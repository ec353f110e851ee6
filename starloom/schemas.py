"""Schema definitions for the flat file, the input tables and the three star schemas."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

# Used for reports from the flat file, which has no year column, and for revisions without a year.
DEFAULT_YEAR = 2023


@dataclass(frozen=True)
class Field:
    """A column with its SQL type. ``required`` means NOT NULL; ``default`` applies when a load omits the column."""

    name: str
    type: str
    required: bool = False
    default: int | None = None

    @property
    def type_parameters(self) -> tuple[int, ...]:
        """The length of a varchar, or the precision and scale of a decimal."""
        return tuple(map(int, re.findall(r"\d+", self.type)))

    @property
    def max_length(self) -> int | None:
        return self.type_parameters[0] if self.type.startswith("varchar") else None

    @property
    def storage_type(self) -> str:
        return "string" if self.max_length else self.type


@dataclass(frozen=True)
class Table:
    """A table definition. ``key`` is its serial primary key, generated when a load omits it."""

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    partition_by: str | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame) -> Table:
        """Create a table definition from the schema of ``df``, without constraints."""
        return cls(
            name, tuple(Field(column, sql_type) for column, sql_type in df.dtypes)
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{field.name}` {field.storage_type}" for field in self.fields
        )

    @property
    def value_fields(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.name != self.key)

    @property
    def value_columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.value_fields)

    @property
    def required_fields(self) -> tuple[Field, ...]:
        """The NOT NULL fields, excluding the primary key."""
        return tuple(field for field in self.value_fields if field.required)

    def altering(self, column: str, **changes: object) -> Table:
        """Return a copy of the table with one column's ``required`` or ``default`` changed."""
        fields = tuple(
            replace(field, **changes) if field.name == column else field
            for field in self.fields
        )
        return replace(self, fields=fields)


@dataclass(frozen=True)
class Dimension:
    """A dimension table and the join keys used to look up its members.

    A staged row joins to every member with the same ``match_on`` values. With ``one_per_match``,
    the dimension is deduplicated on those columns.
    """

    table: Table
    match_on: tuple[str, ...]
    one_per_match: bool = False

    @property
    def key(self) -> str:
        return self.table.key

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.table.value_columns

    @property
    def fans_out(self) -> bool:
        """Whether one staged row can match multiple members and produce multiple facts."""
        return not self.one_per_match and set(self.match_on) != set(self.attributes)


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions. Each foreign key has the same name as the primary key it references."""

    fact: Table
    dimensions: tuple[Dimension, ...]

    @property
    def tables(self) -> tuple[Table, ...]:
        return (*(dimension.table for dimension in self.dimensions), self.fact)

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(dimension.key for dimension in self.dimensions)

    @property
    def match_columns(self) -> tuple[str, ...]:
        """The join keys of all dimensions. A staged row with a null in any of them produces no fact."""
        return tuple(
            column for dimension in self.dimensions for column in dimension.match_on
        )

    def dimension(self, key: str) -> Dimension:
        return self.dimensions[self.keys.index(key)]


class StarFrames(NamedTuple):
    """The DataFrames of a star schema: the facts, and the dimensions indexed by surrogate key name."""

    facts: DataFrame
    members: dict[str, DataFrame]


# The 25 columns of the flat file, in file order.
FLAT_FIELDS = (
    Field("country", "varchar(100)"),
    Field("region", "varchar(50)"),
    Field("hdi_category", "varchar(20)"),
    Field("population", "bigint"),
    Field("screening_rate", "decimal(5,2)"),
    Field("median_age", "int"),
    Field("urbanization_rate", "decimal(5,2)"),
    Field("healthcare_expenditure", "decimal(10,2)"),
    Field("gdp_per_capita", "decimal(10,2)"),
    Field("obesity_rate", "decimal(5,2)"),
    Field("smoking_rate", "decimal(5,2)"),
    Field("alcohol_consumption", "decimal(5,2)"),
    Field("physical_activity_rate", "decimal(5,2)"),
    Field("family_history_rate", "decimal(5,2)"),
    Field("breastfeeding_rate", "decimal(5,2)"),
    Field("average_diagnosis_age", "int"),
    Field("survival_rate", "decimal(5,2)"),
    Field("access_to_care", "decimal(5,2)"),
    Field("education_level", "varchar(20)"),
    Field("women_population", "bigint"),
    Field("breast_cancer_cases", "int"),
    Field("breast_cancer_deaths", "int"),
    Field("cases_per_100k", "decimal(7,2)"),
    Field("deaths_per_100k", "decimal(7,2)"),
    Field("mortality_rate", "decimal(5,2)"),
)
FLAT_COLUMNS = tuple(field.name for field in FLAT_FIELDS)

COUNTRY_ATTRIBUTE_COLUMNS = (
    "region",
    "hdi_category",
    "urbanization_rate",
    "gdp_per_capita",
)
DEMOGRAPHIC_COLUMNS = ("median_age", "education_level")
FACTOR_COLUMNS = (
    "obesity_rate",
    "smoking_rate",
    "alcohol_consumption",
    "physical_activity_rate",
    "family_history_rate",
    "breastfeeding_rate",
)
HEALTHCARE_COLUMNS = ("healthcare_expenditure", "screening_rate", "access_to_care")
MEASURE_COLUMNS = (
    "population",
    "women_population",
    "breast_cancer_cases",
    "breast_cancer_deaths",
    "cases_per_100k",
    "deaths_per_100k",
    "mortality_rate",
    "average_diagnosis_age",
    "survival_rate",
)
DIMENSION_KEYS = ("country_id", "demo_id", "factor_id", "healthcare_id")

COLUMN_TYPES = {
    **{field.name: field.type for field in FLAT_FIELDS},
    **dict.fromkeys(
        ("file_id", "line_no", "revision_id", "fact_id", *DIMENSION_KEYS), "bigint"
    ),
    "country_name": "varchar(100)",
    "year": "int",
    "issued_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "withdrawn": "boolean",
}


def fields_of(*columns: str) -> tuple[Field, ...]:
    """Create fields for the given columns using their standard warehouse types."""
    return tuple(Field(column, COLUMN_TYPES[column]) for column in columns)


def _table_with_primary_key(name: str, key: str, *fields: Field) -> Table:
    return Table(name, (Field(key, "bigint", required=True), *fields), key=key)


DIM_COUNTRY = _table_with_primary_key(
    "dim_country", "country_id", *fields_of("country_name", *COUNTRY_ATTRIBUTE_COLUMNS)
)
DIM_DEMOGRAPHICS = _table_with_primary_key(
    "dim_demographics", "demo_id", *fields_of(*DEMOGRAPHIC_COLUMNS)
)
DIM_HEALTH_FACTORS = _table_with_primary_key(
    "dim_health_factors", "factor_id", *fields_of(*FACTOR_COLUMNS)
)
DIM_HEALTHCARE = _table_with_primary_key(
    "dim_healthcare", "healthcare_id", *fields_of(*HEALTHCARE_COLUMNS)
)
FACT = replace(
    _table_with_primary_key(
        "fact_breast_cancer",
        "fact_id",
        *fields_of(*DIMENSION_KEYS),
        Field("year", "int", default=DEFAULT_YEAR),
        *fields_of(*MEASURE_COLUMNS),
    ),
    partition_by="year",
)

# Version 1 keeps every distinct attribute combination for a country but joins on name only, so a
# row fans out to one fact per combination.
STAR_V1 = Star(
    FACT,
    (
        Dimension(DIM_COUNTRY, ("country_name",)),
        Dimension(DIM_DEMOGRAPHICS, DEMOGRAPHIC_COLUMNS),
        Dimension(DIM_HEALTH_FACTORS, FACTOR_COLUMNS),
        Dimension(DIM_HEALTHCARE, HEALTHCARE_COLUMNS),
    ),
)

# Version 2 keeps one member per country but joins factors and healthcare on their first two
# columns only, so a row fans out to one fact per pair of matching members.
STAR_V2 = Star(
    FACT.altering("year", required=True),
    (
        Dimension(
            DIM_COUNTRY.altering("country_name", required=True),
            ("country_name",),
            one_per_match=True,
        ),
        Dimension(DIM_DEMOGRAPHICS, DEMOGRAPHIC_COLUMNS),
        Dimension(DIM_HEALTH_FACTORS, FACTOR_COLUMNS[:2]),
        Dimension(DIM_HEALTHCARE, HEALTHCARE_COLUMNS[:2]),
    ),
)

# The third schema holds the cleaned export: three dimensions with one row per report, and a
# factless fact table that links them. Every column is NOT NULL.
DIM_PERSON = _table_with_primary_key(
    "dim_person",
    "person_id",
    Field("access_to_care", "double", required=True),
    Field("education_level", "varchar(255)", required=True),
)
DIM_REGION = _table_with_primary_key(
    "dim_region",
    "region_id",
    Field("region", "varchar(255)", required=True),
    Field("urbanization_rate", "double", required=True),
    Field("gdp_per_capita", "double", required=True),
)
DIM_POPULATION = _table_with_primary_key(
    "dim_population",
    "population_id",
    Field("healthcare_expenditure", "double", required=True),
    Field("survival_rate", "double", required=True),
    Field("breast_cancer_cases", "int", required=True),
    Field("breast_cancer_deaths", "int", required=True),
)
REGION_DIMENSIONS = (DIM_PERSON, DIM_REGION, DIM_POPULATION)
REGION_FACT = _table_with_primary_key(
    "fact_cancer_per_region",
    "fact_id",
    *(Field(table.key, "bigint", required=True) for table in REGION_DIMENSIONS),
)

LINE_POSITION = fields_of("file_id", "line_no")
STAGING = Table("staging", (*LINE_POSITION, *FLAT_FIELDS))
QUARANTINE = Table("quarantine", (*LINE_POSITION, Field("raw_line", "string")))

# The input tables.
HEALTH_STATS = Table("health_stats", FLAT_FIELDS)
IMPORT_LINES = Table("import_lines", (*LINE_POSITION, Field("line_text", "string")))
CLEAN_LINES = replace(IMPORT_LINES, name="clean_lines")
CLEAN_STATS = Table(
    "clean_stats",
    (
        Field("line_no", "bigint"),
        Field("country", "string"),
        Field("region", "string"),
        Field("urbanization_rate", "double"),
        Field("gdp_per_capita", "double"),
        Field("access_to_care", "double"),
        Field("education_level", "string"),
        Field("healthcare_expenditure", "double"),
        Field("survival_rate", "double"),
        Field("breast_cancer_cases", "int"),
        Field("breast_cancer_deaths", "int"),
    ),
)
STAT_REVISIONS = Table(
    "stat_revisions",
    fields_of(
        "revision_id",
        "fact_id",
        "issued_at",
        "received_at",
        "withdrawn",
        "year",
        *FLAT_COLUMNS,
    ),
)
STORED_FACTS = replace(FACT, name="stored_facts", partition_by=None)
STORED_DIMENSIONS = {
    "country_id": replace(DIM_COUNTRY, name="stored_country"),
    "demo_id": replace(DIM_DEMOGRAPHICS, name="stored_demographics"),
    "factor_id": replace(DIM_HEALTH_FACTORS, name="stored_factors"),
    "healthcare_id": replace(DIM_HEALTHCARE, name="stored_healthcare"),
}
STORED_COUNTRY = STORED_DIMENSIONS["country_id"]
STORED_TABLES = (STORED_FACTS, *STORED_DIMENSIONS.values())
# Maps each star schema table name to the corresponding input table name.
STORED_NAMES = {
    table.name: stored.name
    for table in STAR_V1.tables
    for stored in STORED_TABLES
    if stored.key == table.key
}
