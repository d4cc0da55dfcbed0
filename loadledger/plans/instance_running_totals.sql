-- Counters just after each completion, per server.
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
ch_totals AS (
    SELECT instance_id, workload, min(seq) AS first_seq FROM facts GROUP BY instance_id, workload
),
ch_ranked AS (
    SELECT instance_id, workload, row_number() OVER (PARTITION BY instance_id ORDER BY first_seq, workload) AS admit_rank
    FROM ch_totals WHERE workload NOT IN ('__UNSPECIFIED__', '__OVERFLOW__')
),
charged AS (
    SELECT f.* REPLACE (CASE WHEN workload IN ('__UNSPECIFIED__', '__OVERFLOW__') THEN workload
                            WHEN admit_rank <= 5000 THEN workload
                            ELSE '__OVERFLOW__' END AS workload)
    FROM facts f LEFT JOIN ch_ranked USING (instance_id, workload)
)
SELECT instance_id, seq, workload, CAST(count(*) OVER (PARTITION BY instance_id, workload ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count_queries, CAST(sum(rows_examined) OVER (PARTITION BY instance_id, workload ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_rows_examined, CAST(sum(rows_sent) OVER (PARTITION BY instance_id, workload ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_rows_sent, CAST(sum(rows_affected) OVER (PARTITION BY instance_id, workload ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_rows_affected, CAST(sum(duration_us) OVER (PARTITION BY instance_id, workload ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_duration_us FROM charged
