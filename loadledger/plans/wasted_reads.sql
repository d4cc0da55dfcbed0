-- Rows that statements of a shape read but neither return nor change.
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
    SELECT c.instance_id, c.seq, f.workload, f.rows_examined, f.rows_sent, f.rows_affected, f.duration_us, c.start_ts, c.end_ts,
           trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
               regexp_replace(split_part(c.query_text, chr(0), 1), '/\*[^\r\n]*?\*/', ' ', 'g'),
               '([0-9]|''([^''\\]|\\(?s:.))*(''|\\?\z)|"([^"\\]|\\(?s:.))*("|\\?\z))+', '?', 'g'),
               '[ \t\r\n]+', ' ', 'g'),
               '\?( *, *\?)+', '?', 'g'), '\(\?\)( *, *\(\?\))+', '(?)', 'g'), ' ') AS shape
    FROM completions c JOIN facts f USING (instance_id, seq)
    WHERE c.query_text IS NOT NULL
),
unused AS (SELECT *, greatest(rows_examined - rows_sent - rows_affected, 0) AS unused FROM shaped),
worst AS (
    SELECT DISTINCT ON (workload, shape) workload, shape, instance_id AS worst_instance_id, seq AS worst_seq
    FROM unused ORDER BY workload, shape, unused DESC, instance_id, seq
),
totals AS (
    SELECT workload, shape, count(*) AS executions, CAST(sum(unused) AS BIGINT) AS unused_rows, CAST(sum(duration_us) AS BIGINT) AS sum_duration_us
    FROM unused GROUP BY ALL
)
SELECT workload, shape, executions, unused_rows, sum_duration_us, worst_instance_id, worst_seq
FROM totals JOIN worst USING (workload, shape) WHERE unused_rows > 0
