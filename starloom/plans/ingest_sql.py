"""DuckDB reference queries for the ``ingest`` jobs. Lines are unnested to one row per field for validation."""

from starloom.schemas import FLAT_COLUMNS, FLAT_FIELDS
from starloom.sources.named_csv import NA_VALUES, REQUIRED_COLUMNS

_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'
_IS_INTEGER = "regexp_full_match(text, ' *[+-]?[0-9]+ *')"
_IS_NUMBER = (
    r"regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
)


def _split_fields(lines_table: str) -> str:
    """Build a query adding a ``fields`` array to each line. Malformed lines and unquoted empty fields yield null."""
    return f"""
        SELECT *, CASE WHEN regexp_full_match(line_text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') THEN [
                      if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), nullif(raw, ''))
                      FOR raw IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)
                  ] END AS fields
        FROM {lines_table}"""


def _normalize_name(name_expr: str) -> str:
    return f"translate(trim({name_expr}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _try_cast(expr: str, sql_type: str) -> str:
    """Build a null-on-failure cast. DuckDB rejects ``1010e-2`` for a narrow decimal, so retry via a wider one."""
    fallback = (
        f"try_cast({expr} AS DECIMAL(38,18))"
        if sql_type.startswith("decimal")
        else "NULL"
    )
    return (
        f"coalesce(try_cast({expr} AS {sql_type}), try_cast({fallback} AS {sql_type}))"
    )


_LAYOUT = ", ".join(
    f"({position}, '{field.name}', '{field.type}', {field.max_length or 'NULL'})"
    for position, field in enumerate(FLAT_FIELDS, start=1)
)
_OVERFLOW_CASES = " ".join(
    f"WHEN '{sql_type}' THEN {_try_cast('text', sql_type)} IS NULL"
    for sql_type in sorted(
        {field.type for field in FLAT_FIELDS if not field.max_length}
    )
)
_TYPED_COLUMNS = ", ".join(
    _try_cast(f"if(valid, fields[{position}], NULL)", field.type) + f" AS {field.name}"
    for position, field in enumerate(FLAT_FIELDS, start=1)
)
_VALIDATION_CTES = f"""
    layout(position, column_name, sql_type, max_length) AS (VALUES {_LAYOUT}),
    cells AS (
        SELECT file_id, line_no, unnest(fields) AS text, generate_subscripts(fields, 1)::INT AS position
        FROM lines WHERE line_no <> 1 AND len(fields) = 25),
    faults AS (
        SELECT file_id, line_no, position, column_name,
               CASE WHEN max_length IS NOT NULL THEN if(length(text) > max_length, 'too_long', NULL)
                    WHEN NOT if(sql_type LIKE '%int', {_IS_INTEGER}, {_IS_NUMBER}) THEN 'not_a_number'
                    WHEN CASE sql_type {_OVERFLOW_CASES} END THEN 'out_of_range'
               END AS reason,
               text AS raw_value
        FROM cells JOIN layout USING (position) WHERE text IS NOT NULL AND reason IS NOT NULL
        UNION ALL
        SELECT file_id, line_no, 0, NULL, 'shape', line_text
        FROM lines WHERE line_no <> 1 AND len(fields) IS DISTINCT FROM 25),
    records AS (
        SELECT *, NOT EXISTS (FROM faults WHERE file_id = lines.file_id AND line_no = lines.line_no) AS valid
        FROM lines WHERE line_no <> 1),
    verdicts AS (
        SELECT file_id, count(valid) AS records,
               count(*) FILTER (NOT valid) AS invalid_records,
               min(line_no) FILTER (NOT valid) AS first_invalid_line,
               count(*) FILTER (valid AND fields[1] IS NULL) AS null_countries,
               invalid_records = 0 AS accepted_v1,
               invalid_records + null_countries = 0 AS accepted_v2
        FROM (SELECT DISTINCT file_id FROM lines) LEFT JOIN records USING (file_id) GROUP BY file_id)"""
_FLAT_FILE_CTES = f"WITH lines AS ({_split_fields('import_lines')}), {_VALIDATION_CTES}"
_REALIGNED_FILE_CTES = f"""
    WITH headed AS (
        SELECT *, [{_normalize_name("name")} FOR name IN any_value(fields) FILTER (line_no = 1) OVER file] AS header
        FROM ({_split_fields("import_lines")}) WINDOW file AS (PARTITION BY file_id)),
    lines AS (
        SELECT file_id, line_no, line_text,
               if(list_sort(header) = {sorted(FLAT_COLUMNS)} AND len(fields) = 25,
                  [fields[list_position(header, name)] FOR name IN {list(FLAT_COLUMNS)}],
                  fields) AS fields
        FROM headed),
    {_VALIDATION_CTES}"""


def accepted_records(accepted_column: str, file_ctes: str = _FLAT_FILE_CTES) -> str:
    return f"""{file_ctes}
        SELECT file_id, line_no, {_TYPED_COLUMNS} FROM records JOIN verdicts USING (file_id) WHERE {accepted_column}"""


STRICT_STAGING = accepted_records("accepted_v1")
REALIGNED_STAGING = accepted_records("accepted_v1", _REALIGNED_FILE_CTES)
FILE_VERDICTS = f"{_FLAT_FILE_CTES} SELECT * FROM verdicts"
FIELD_FAULTS = f"{_FLAT_FILE_CTES} SELECT * FROM faults"

RECORDS_WITH_STATUS = f"""{_FLAT_FILE_CTES}
    SELECT file_id, line_no, if(valid, 'loaded', 'quarantined') AS status, {_TYPED_COLUMNS},
           if(valid, NULL, line_text) AS raw_line
    FROM records"""

HEADER_DRIFT = f"""{_FLAT_FILE_CTES},
    headers AS (SELECT file_id, any_value(fields) FILTER (line_no = 1) AS header FROM lines GROUP BY file_id),
    positions AS (SELECT *, unnest(generate_series(1, greatest(25, len(header))))::INT AS position FROM headers),
    pairs AS (
        SELECT file_id, position, column_name AS expected_name,
               if(position <= len(header), coalesce(header[position], ''), NULL) AS found_name,
               {_normalize_name("found_name")} AS tidy
        FROM positions LEFT JOIN layout USING (position))
    SELECT * EXCLUDE (tidy),
           CASE WHEN found_name IS NULL THEN 'missing'
                WHEN position > 25 THEN 'extra'
                WHEN tidy IN (SELECT column_name FROM layout) THEN 'moved'
                ELSE 'renamed'
           END AS kind
    FROM pairs WHERE tidy IS DISTINCT FROM expected_name"""

RESENT_FILES = """
    SELECT file_id, min(file_id) OVER (PARTITION BY content) AS first_file_id, len(content) AS records
    FROM (SELECT file_id, list((line_no, line_text) ORDER BY line_no) AS content
          FROM import_lines WHERE line_no <> 1 GROUP BY file_id)
    QUALIFY file_id > first_file_id"""

_EXPORT_FILE_CTES = f"""
    WITH lines AS ({_split_fields("clean_lines")}),
    usable AS (
        SELECT file_id, any_value(fields) FILTER (line_no = 1) AS header
        FROM lines GROUP BY file_id
        HAVING count(fields) = count(*) AND max(len(fields)) = len(header)
           AND list_has_all(header, {list(REQUIRED_COLUMNS)})),
    names AS (
        SELECT file_id, generate_subscripts(header, 1)::INT AS position, coalesce(unnest(header), '') AS column_name
        FROM usable),
    cells AS (
        SELECT file_id, line_no, position, column_name,
               if(fields[position] IN {NA_VALUES}, NULL, fields[position]) AS text
        FROM names LEFT JOIN (FROM lines WHERE line_no <> 1 AND trim(line_text, ' ') <> '') USING (file_id))"""

_NAMED_VALUES = ", ".join(
    f"first({'text' if sql_type == 'string' else 'number'} ORDER BY position) FILTER (column_name = '{name}')"
    f" AS {name.lower()}"
    for name, sql_type in REQUIRED_COLUMNS.items()
)
RECORDS_BY_NAME = f"""{_EXPORT_FILE_CTES}
    SELECT file_id, line_no, {_NAMED_VALUES}
    FROM (SELECT *, if({_IS_NUMBER}, try_cast(text AS DOUBLE), NULL) AS number FROM cells)
    WHERE line_no IS NOT NULL GROUP BY file_id, line_no"""

INFERRED_TYPES = f"""{_EXPORT_FILE_CTES}
    SELECT file_id, position, column_name,
           CASE WHEN count(line_no) = 0 OR bool_or(NOT {_IS_NUMBER}) THEN 'string'
                WHEN count(try_cast(text AS BIGINT)) FILTER ({_IS_INTEGER}) = count(*) THEN 'bigint'
                ELSE 'double'
           END AS inferred_type,
           count(line_no) AS records, count(line_no) - count(text) AS missing_values
    FROM cells GROUP BY file_id, position, column_name"""
