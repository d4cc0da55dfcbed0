-- Load per workload, with untagged statements given to the tag most common for their shape.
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
facts AS (
    SELECT instance_id, seq, end_ts, tag,
           coalesce(tag, '__UNSPECIFIED__') AS workload,
           coalesce(rows_examined, 0) AS rows_examined,
           coalesce(rows_sent, 0) AS rows_sent,
           CASE WHEN status = 'OK' THEN coalesce(rows_affected, 0) ELSE 0 END AS rows_affected,
           coalesce(date_diff('microsecond', start_ts, end_ts), 0) AS duration_us
    FROM tagged
),
shaped AS (
    SELECT f.tag, f.duration_us,
           nullif(trim(regexp_replace(regexp_replace(
               regexp_replace(split_part(c.query_text, chr(0), 1), '/\*[^\r\n]*?\*/', ' ', 'g'),
               '[0-9]+', '0', 'g'), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS shape
    FROM completions c JOIN facts f USING (instance_id, seq)
),
votes AS (
    SELECT shape, tag, count(*) AS n FROM shaped
    WHERE shape IS NOT NULL AND tag NOT IN ('__UNSPECIFIED__', '__OVERFLOW__')
    GROUP BY ALL
),
winners AS (SELECT DISTINCT ON (shape) shape, tag AS likely FROM votes ORDER BY shape, n DESC, tag),
charged AS (
    SELECT coalesce(tag, likely, '__UNSPECIFIED__') AS workload, tag IS NULL AND likely IS NOT NULL AS inferred, duration_us
    FROM shaped LEFT JOIN winners USING (shape)
)
SELECT workload, count(*) FILTER (NOT inferred) AS own_queries,
       CAST(coalesce(sum(duration_us) FILTER (NOT inferred), 0) AS BIGINT) AS own_duration_us,
       count(*) FILTER (inferred) AS inferred_queries,
       CAST(coalesce(sum(duration_us) FILTER (inferred), 0) AS BIGINT) AS inferred_duration_us
FROM charged GROUP BY workload
