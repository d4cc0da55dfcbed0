-- Tags that differ only in letter case.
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
SELECT lower(workload) AS folded, workload, CAST(completions AS BIGINT) AS completions
FROM tc WHERE lower(workload) IN (SELECT lower(workload) FROM tc GROUP BY 1 HAVING count(*) > 1)
