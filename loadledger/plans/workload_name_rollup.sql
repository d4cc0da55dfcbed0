-- Totals by each beginning of a workload name that ends before a separator, and by the name.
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
names AS (
    SELECT workload, count(*) AS n, sum(rows_examined) AS examined, sum(rows_sent) AS sent, sum(rows_affected) AS affected, sum(duration_us) AS us
    FROM facts GROUP BY workload
),
beginnings AS (
    SELECT *, unnest(list_filter(range(1, length(workload) + 1), lambda i:
        i = length(workload) OR substr(workload, CAST(i + 1 AS BIGINT), 1) IN ('/', ':', '.', '\'))) AS upto
    FROM names
),
placed AS (
    SELECT *, substr(workload, 1, upto) AS prefix,
           lag(substr(workload, 1, upto)) OVER (PARTITION BY workload ORDER BY upto) AS parent
    FROM beginnings
)
SELECT prefix, parent, count(*) AS names, CAST(sum(CASE WHEN prefix = workload THEN n ELSE 0 END) AS BIGINT) AS own_queries,
       CAST(sum(n) AS BIGINT) AS count_queries, CAST(sum(examined) AS BIGINT) AS sum_rows_examined, CAST(sum(sent) AS BIGINT) AS sum_rows_sent,
       CAST(sum(affected) AS BIGINT) AS sum_rows_affected, CAST(sum(us) AS BIGINT) AS sum_duration_us
FROM placed GROUP BY prefix, parent
