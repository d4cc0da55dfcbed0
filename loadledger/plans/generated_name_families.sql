-- Names of an epoch that differ only in their digits, and the slots they take.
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
markers AS (
    SELECT DISTINCT ON (instance_id, seq) instance_id, seq, action
    FROM lifecycle_markers
),
marked AS (
    SELECT instance_id, seq, action,
           lead(seq) OVER (PARTITION BY instance_id ORDER BY seq) AS end_seq,
           lead(action) OVER (PARTITION BY instance_id ORDER BY seq) AS end_action,
           count(*) FILTER (WHERE action = 'LOAD') OVER (
               PARTITION BY instance_id ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS epoch
    FROM markers
),
epochs AS (
    SELECT instance_id, CAST(epoch AS BIGINT) AS epoch, seq AS load_seq, end_seq, end_action
    FROM marked WHERE action = 'LOAD'
),
fleet_facts AS (
    SELECT f.*, e.epoch
    FROM facts f JOIN epochs e
      ON f.instance_id = e.instance_id AND f.seq >= e.load_seq
     AND (e.end_seq IS NULL OR f.seq < e.end_seq)
),
summary_totals AS (
    SELECT instance_id, epoch, workload, count(*) AS count_queries, sum(rows_examined) AS sum_rows_examined,
           sum(rows_sent) AS sum_rows_sent, sum(rows_affected) AS sum_rows_affected,
           sum(duration_us) AS sum_duration_us, min(seq) AS first_seq
    FROM fleet_facts
    GROUP BY instance_id, epoch, workload
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY instance_id, epoch ORDER BY first_seq, workload) <= 5000 AS admitted
    FROM summary_totals WHERE workload NOT IN ('__UNSPECIFIED__', '__OVERFLOW__')
)
SELECT instance_id, epoch, regexp_replace(workload, '[0-9]+', '#', 'g') AS family, count(*) AS names,
       count(*) FILTER (admitted) AS slots, count(*) FILTER (count_queries = 1) AS used_once,
       CAST(sum(count_queries) AS BIGINT) AS count_queries, CAST(sum(sum_duration_us) AS BIGINT) AS sum_duration_us,
       CAST(coalesce(sum(count_queries) FILTER (NOT admitted), 0) AS BIGINT) AS overflow_queries
FROM ranked GROUP BY ALL HAVING count(*) >= 2
