-- What each dashboard read returned, brute force.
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
reads AS (
    SELECT r.read_id, r.instance_id, r.cut_seq, e.epoch
    FROM summary_reads r JOIN epochs e
      ON r.instance_id = e.instance_id AND r.cut_seq >= e.load_seq AND (e.end_seq IS NULL OR r.cut_seq < e.end_seq)
),
read_facts AS (
    SELECT r.read_id, f.* FROM reads r JOIN fleet_facts f
      ON f.instance_id = r.instance_id AND f.epoch = r.epoch AND f.seq < r.cut_seq
),
summary_totals AS (
    SELECT read_id, workload, count(*) AS count_queries, sum(rows_examined) AS sum_rows_examined,
           sum(rows_sent) AS sum_rows_sent, sum(rows_affected) AS sum_rows_affected,
           sum(duration_us) AS sum_duration_us, min(seq) AS first_seq
    FROM read_facts
    GROUP BY read_id, workload
),
summary_ranked AS (
    SELECT read_id, workload, row_number() OVER (PARTITION BY read_id ORDER BY first_seq, workload) AS admit_rank
    FROM summary_totals
    WHERE workload NOT IN ('__UNSPECIFIED__', '__OVERFLOW__')
),
summary_labeled AS (
    SELECT read_id, CASE WHEN workload IN ('__UNSPECIFIED__', '__OVERFLOW__') THEN workload
                WHEN admit_rank <= 5000 THEN workload
                ELSE '__OVERFLOW__' END AS workload,
           count_queries, sum_rows_examined, sum_rows_sent, sum_rows_affected, sum_duration_us,
           CASE WHEN workload = '__UNSPECIFIED__' THEN 0
                WHEN workload = '__OVERFLOW__' THEN 1
                WHEN admit_rank <= 5000 THEN admit_rank + 1
                ELSE 1 END AS slot
    FROM summary_totals LEFT JOIN summary_ranked USING (read_id, workload)
    UNION ALL
    SELECT read_id, r.workload, 0 AS count_queries, 0 AS sum_rows_examined, 0 AS sum_rows_sent, 0 AS sum_rows_affected, 0 AS sum_duration_us, r.slot
    FROM (SELECT DISTINCT read_id FROM reads) sc
    CROSS JOIN (VALUES ('__UNSPECIFIED__', 0), ('__OVERFLOW__', 1)) r(workload, slot)
),
summary AS (
    SELECT read_id, workload,
           CAST(sum(count_queries) AS BIGINT) AS count_queries,
           CAST(sum(sum_rows_examined) AS BIGINT) AS sum_rows_examined,
           CAST(sum(sum_rows_sent) AS BIGINT) AS sum_rows_sent,
           CAST(sum(sum_rows_affected) AS BIGINT) AS sum_rows_affected,
           CAST(sum(sum_duration_us) AS BIGINT) AS sum_duration_us,
           CAST(min(slot) AS BIGINT) AS slot
    FROM summary_labeled
    GROUP BY read_id, workload
)
SELECT s.read_id, r.epoch, s.workload, s.count_queries, s.sum_rows_examined, s.sum_rows_sent, s.sum_rows_affected, s.sum_duration_us FROM summary s JOIN reads r USING (read_id)
