"""What the queries return, in DuckDB SQL, for those that SQL can state. The tests compare each with its query."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY n_code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM normalised
"""

BOILERPLATE_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
), judged AS (
    SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""
