-- Untagged completions grouped by statement shape.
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
SELECT shape, CAST(count(*) AS BIGINT) AS completions, CAST(count(DISTINCT instance_id) AS BIGINT) AS servers,
       CAST(sum(coalesce(rows_examined, 0)) AS BIGINT) AS sum_rows_examined,
       CAST(sum(coalesce(date_diff('microsecond', start_ts, end_ts), 0)) AS BIGINT) AS sum_duration_us
FROM (
    SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(query_text,
               '''([^'']|'''')*''', '?', 'g'), '[0-9]+', '?', 'g'), '\?([ \t\r\n]*,[ \t\r\n]*\?)+', '?+', 'g'),
               '[ \t\r\n]+', ' ', 'g'), ' ') AS shape
    FROM tagged WHERE tag IS NULL
)
GROUP BY shape
