-- Running time per server, minute and workload.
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
running AS (
    SELECT c.instance_id, f.workload, c.start_ts, c.end_ts
    FROM completions c JOIN facts f USING (instance_id, seq)
    WHERE c.end_ts > c.start_ts
),
minutes AS (
    SELECT *, unnest(generate_series(date_trunc('minute', start_ts), end_ts - INTERVAL 1 microsecond, INTERVAL 1 minute)) AS minute
    FROM running
),
busy AS (
    SELECT instance_id, minute, workload, count(*) AS statements,
           CAST(sum(date_diff('microsecond', greatest(start_ts, minute), least(end_ts, minute + INTERVAL 1 minute))) AS BIGINT) AS busy_us
    FROM minutes GROUP BY ALL
)
SELECT instance_id, minute, workload, statements, busy_us, busy_us / 60000000 AS avg_running FROM busy
