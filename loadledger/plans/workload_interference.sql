-- Statements of a workload that start while another one runs on the server, and the others.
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
    SELECT c.instance_id, c.seq, f.workload, c.start_ts, c.end_ts, f.duration_us
    FROM completions c JOIN facts f USING (instance_id, seq)
    WHERE c.end_ts > c.start_ts
),
meets AS (
    SELECT DISTINCT a.instance_id, a.workload, b.workload AS neighbour, a.seq, a.duration_us
    FROM running a JOIN running b
      ON a.instance_id = b.instance_id AND a.workload <> b.workload AND b.start_ts <= a.start_ts AND b.end_ts > a.start_ts
),
met AS (
    SELECT instance_id, workload, neighbour, count(*) AS met, CAST(sum(duration_us) AS BIGINT) AS met_duration_us
    FROM meets GROUP BY ALL
),
totals AS (
    SELECT instance_id, workload, count(*) AS n, CAST(sum(duration_us) AS BIGINT) AS us FROM running GROUP BY ALL
)
SELECT instance_id, workload, neighbour, met, met_duration_us, n - met AS apart, us - met_duration_us AS apart_duration_us,
       CASE WHEN n > met THEN (met_duration_us / met) / ((us - met_duration_us) / (n - met)) END AS slowdown
FROM met JOIN totals USING (instance_id, workload)
