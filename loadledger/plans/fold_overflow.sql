-- Capped totals without zero rows: admitted names keep their totals, the
-- rest is folded into overflow.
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
    SELECT seq, coalesce(tag, '__UNSPECIFIED__') AS workload,
           coalesce(rows_examined, 0) AS rows_examined,
           coalesce(rows_sent, 0) AS rows_sent,
           CASE WHEN status = 'OK' THEN coalesce(rows_affected, 0) ELSE 0 END AS rows_affected,
           coalesce(date_diff('microsecond', start_ts, end_ts), 0) AS duration_us
    FROM tagged
),
totals AS (
    SELECT workload, count(*) AS count_queries, sum(rows_examined) AS sum_rows_examined,
           sum(rows_sent) AS sum_rows_sent, sum(rows_affected) AS sum_rows_affected,
           sum(duration_us) AS sum_duration_us, min(seq) AS first_seq
    FROM facts GROUP BY workload
),
ranked AS (
    SELECT workload, row_number() OVER (ORDER BY first_seq, workload) AS admit_rank
    FROM totals WHERE workload NOT IN ('__UNSPECIFIED__', '__OVERFLOW__')
)
SELECT CASE WHEN workload IN ('__UNSPECIFIED__', '__OVERFLOW__') THEN workload
            WHEN admit_rank <= 5000 THEN workload
            ELSE '__OVERFLOW__' END AS workload,
       CAST(sum(count_queries) AS BIGINT) AS count_queries,
       CAST(sum(sum_rows_examined) AS BIGINT) AS sum_rows_examined,
       CAST(sum(sum_rows_sent) AS BIGINT) AS sum_rows_sent,
       CAST(sum(sum_rows_affected) AS BIGINT) AS sum_rows_affected,
       CAST(sum(sum_duration_us) AS BIGINT) AS sum_duration_us
FROM totals LEFT JOIN ranked USING (workload)
GROUP BY 1
