"""DuckDB reference queries for the ingest jobs."""

from textpulse.plans.common_sql import WORD_VECTORS_CTE, parse_number_sql

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_LINE_PATTERN = f"^{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}$"

TRAINING_CSV_ROUND_TRIP = """
SELECT 'train' AS source, item_id, nullif(sentiment, '') AS sentiment, nullif(sentiment_text, '') AS sentiment_text
FROM train_posts
UNION ALL SELECT 'test', item_id, NULL, nullif(sentiment_text, '') FROM test_posts
"""

LABELLED_CSV_INGEST = f"""
WITH decoded AS (
    SELECT line_id, line_no, regexp_replace(coalesce(array_to_string(
        list_transform(regexp_extract_all(hex(raw), '..'), lambda byte: chr(('0x' || byte)::INT)), ''
    ), ''), '\\r$', '') AS line
    FROM labelled_lines
),
cut AS (
    SELECT *, list_transform(
        [regexp_extract(line, '{_LINE_PATTERN}', 1), regexp_extract(line, '{_LINE_PATTERN}', 2), regexp_extract(line, '{_LINE_PATTERN}', 3)],
        lambda field: CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM decoded
),
judged AS (
    SELECT *, {parse_number_sql("fields[2]")} AS number, CASE
        WHEN line_no = 1 THEN 'header'
        WHEN NOT regexp_matches(line, '{_LINE_PATTERN}') THEN 'malformed'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'bad_id'
        WHEN number IS NULL OR number NOT IN (0, 1) THEN 'bad_label'
        ELSE 'ok' END AS status
    FROM cut
)
SELECT line_id, status, CASE WHEN status = 'ok' THEN fields[1]::BIGINT END AS item_id,
       CASE WHEN status = 'ok' THEN number::INT END AS label, CASE WHEN status = 'ok' THEN fields[3] END AS text
FROM judged
"""

WORD_VECTOR_FILE_LOAD = f"WITH {WORD_VECTORS_CTE} SELECT * FROM word_vectors"
