-- Tags longer than 50 characters and prefix collisions.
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
),
tc AS (SELECT tag AS workload, count(*) AS completions FROM tagged WHERE tag IS NOT NULL GROUP BY tag)
SELECT workload, CAST(length(workload) AS INTEGER) AS name_length, left(workload, 50) AS prefix50,
       CAST(completions AS BIGINT) AS completions,
       (SELECT count(*) FROM tc t WHERE left(t.workload, 50) = left(tc.workload, 50)) > 1 AS collides
FROM tc WHERE length(workload) > 50
