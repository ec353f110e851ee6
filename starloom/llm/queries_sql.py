"""DuckDB reference implementations of the queries over the same tables, limited to what SQL can express."""

_WHITESPACE = r"\x20\x09-\x0D"
_TEXT = "coalesce(text, '')"


def _lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _words(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{_WHITESPACE}]+')"


def _crc32(ascii_text: str) -> str:
    """Build a SQL expression that computes the standard CRC-32 bit by bit, since DuckDB has no built-in for it."""
    bits = f"[(ascii({ascii_text}[i // 8 + 1]) >> (i % 8))::BIGINT FOR i IN range(8 * length({ascii_text}))]"
    reducer = (
        f"lambda crc, next_bit: xor(crc >> 1, (xor(crc, next_bit) & 1) * {0xEDB88320})"
    )
    return f"xor(list_reduce({bits}, {reducer}, {0xFFFFFFFF}), {0xFFFFFFFF})"


DEDUPLICATED_LINES = f"""
WITH split AS (SELECT row_number() OVER () AS row_no, doc_id, string_split({_TEXT}, chr(10)) AS lines FROM documents),
lines AS (SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (SELECT *, {_lower(f"regexp_replace(line, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g')")} AS key FROM lines),
owners AS (
    SELECT key, min(doc_id) AS owner FROM keyed WHERE length(key) >= 10 GROUP BY key HAVING count(DISTINCT doc_id) >= 2
),
judged AS (SELECT *, coalesce(doc_id <> owner, false) AS dropped FROM keyed LEFT JOIN owners USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

# Reference for language_model_scores, excluding the context-mixing model's columns.
WORD_MODEL_SCORES = f"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, list_append({_words(_lower(_TEXT))}, '') AS tokens,
        coalesce({_crc32("(doc_id::VARCHAR)")} % 7 = 2, false) AS held_out
    FROM documents
),
tokens AS (SELECT row_no, doc_id, held_out, unnest(tokens) AS token FROM split),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY row_no, doc_id, held_out, n
"""

# Reference for quality_verdicts, excluding the cascade's ``kept`` column.
QUALITY_COUNTS = f"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_TEXT} AS body, {_words(_TEXT)} AS words,
        [line FOR line IN string_split({_TEXT}, chr(10)) IF regexp_matches(line, '[^{_WHITESPACE}]')] AS lines
    FROM documents
),
words AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT row_no, place, string_agg(word, ' ') OVER eight AS run FROM words
    WINDOW eight AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
),
repeated AS (SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1),
covered AS (
    SELECT row_no, count(DISTINCT place + step) AS repeats FROM repeated, range(8) AS steps(step) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[{_WHITESPACE}]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""
