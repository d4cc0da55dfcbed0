-- Per workload: completions, failed (status ERROR in any case), unknown status, and the failed share of known ones.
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
SELECT coalesce(tag, '__UNSPECIFIED__') AS workload,
       CAST(count(*) AS BIGINT) AS completions,
       CAST(count(*) FILTER (WHERE upper(status) = 'ERROR') AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS unknown_status,
       CASE WHEN count(status) > 0
            THEN count(*) FILTER (WHERE upper(status) = 'ERROR') / count(status) END::DOUBLE AS error_share
FROM tagged
GROUP BY 1
