-- The tag of each completion.
WITH completions AS (
    SELECT DISTINCT ON (instance_id, seq) *
    FROM statement_log
    WHERE event_kind = 'STATUS_END'
),
tagged AS (
    SELECT *,
           nullif(regexp_extract(
               array_to_string(regexp_extract_all(split_part(query_text, chr(0), 1), '/\*[^\r\n]*?\*/'), ' '),
               'WORKLOAD_NAME=([A-Za-z0-9_:./\\-]+)', 1), '') AS tag
    FROM completions
)
SELECT instance_id, seq, tag FROM tagged
