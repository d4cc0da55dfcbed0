-- The earliest busiest moment of each server and day, and who ran then.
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
moments AS (
    SELECT DISTINCT instance_id, start_ts AS moment FROM running
    UNION
    SELECT instance_id, unnest(generate_series(date_trunc('day', start_ts) + INTERVAL 1 day, end_ts - INTERVAL 1 microsecond, INTERVAL 1 day))
    FROM running
),
counted AS (
    SELECT m.instance_id, CAST(m.moment AS DATE) AS day, m.moment, count(*) AS n
    FROM moments m JOIN running r ON r.instance_id = m.instance_id AND r.start_ts <= m.moment AND r.end_ts > m.moment
    GROUP BY ALL
),
peaks AS (
    SELECT DISTINCT ON (instance_id, day) instance_id, day, moment AS peak_at, n AS peak_running
    FROM counted ORDER BY instance_id, day, n DESC, moment
)
SELECT p.instance_id, p.day, r.workload, count(*) AS running, p.peak_at, p.peak_running
FROM peaks p JOIN running r ON r.instance_id = p.instance_id AND r.start_ts <= p.peak_at AND r.end_ts > p.peak_at
GROUP BY ALL
