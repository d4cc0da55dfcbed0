-- Load per workload over logged servers and servers that are only polled.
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
scr AS (SELECT DISTINCT ON (instance_id, scraped_at, workload) * FROM summary_scrapes),
polls AS (
    SELECT instance_id, scraped_at, lag(scraped_at) OVER (PARTITION BY instance_id ORDER BY scraped_at) AS previous_scraped_at
    FROM (SELECT DISTINCT instance_id, scraped_at FROM scr)
),
resets AS (
    SELECT DISTINCT p.instance_id, p.scraped_at, p.previous_scraped_at
    FROM polls p
    JOIN scr a ON a.instance_id = p.instance_id AND a.scraped_at = p.scraped_at
    JOIN scr b ON b.instance_id = p.instance_id AND b.scraped_at = p.previous_scraped_at AND b.workload = a.workload
    WHERE a.count_queries < b.count_queries
),
rows AS (
    SELECT s.*, lag(scraped_at) OVER w AS prev_at,
           lag(count_queries) OVER w AS p1, lag(sum_rows_examined) OVER w AS p2, lag(sum_rows_sent) OVER w AS p3,
           lag(sum_rows_affected) OVER w AS p4, lag(sum_duration_us) OVER w AS p5
    FROM scr s WINDOW w AS (PARTITION BY instance_id, workload ORDER BY scraped_at)
),
flagged AS (
    SELECT r.*, EXISTS (SELECT 1 FROM resets x WHERE x.instance_id = r.instance_id
                        AND x.scraped_at > r.prev_at AND x.scraped_at <= r.scraped_at) AS reloaded
    FROM rows r
),
increase AS (
    SELECT instance_id, workload,
           CAST(sum(CASE WHEN prev_at IS NULL THEN 0 WHEN reloaded THEN count_queries ELSE count_queries - p1 END) AS BIGINT) AS added_queries,
           CAST(sum(CASE WHEN prev_at IS NULL THEN 0 WHEN reloaded THEN sum_rows_examined ELSE sum_rows_examined - p2 END) AS BIGINT) AS added_rows_examined,
           CAST(sum(CASE WHEN prev_at IS NULL THEN 0 WHEN reloaded THEN sum_rows_sent ELSE sum_rows_sent - p3 END) AS BIGINT) AS added_rows_sent,
           CAST(sum(CASE WHEN prev_at IS NULL THEN 0 WHEN reloaded THEN sum_rows_affected ELSE sum_rows_affected - p4 END) AS BIGINT) AS added_rows_affected,
           CAST(sum(CASE WHEN prev_at IS NULL THEN 0 WHEN reloaded THEN sum_duration_us ELSE sum_duration_us - p5 END) AS BIGINT) AS added_duration_us
    FROM flagged GROUP BY instance_id, workload
),
servers AS (
    SELECT instance_id, workload, 1 AS logged, count(*) AS queries, sum(rows_examined) AS rows_examined, sum(rows_sent) AS rows_sent,
           sum(rows_affected) AS rows_affected, sum(duration_us) AS duration_us
    FROM facts GROUP BY ALL
    UNION ALL
    SELECT instance_id, workload, 0, added_queries, added_rows_examined, added_rows_sent, added_rows_affected, added_duration_us
    FROM increase WHERE instance_id NOT IN (SELECT instance_id FROM statement_log)
)
SELECT workload, count(*) FILTER (logged = 1) AS logged_servers, count(*) FILTER (logged = 0) AS polled_servers,
       CAST(sum(queries) AS BIGINT) AS queries, CAST(sum(rows_examined) AS BIGINT) AS rows_examined, CAST(sum(rows_sent) AS BIGINT) AS rows_sent,
       CAST(sum(rows_affected) AS BIGINT) AS rows_affected, CAST(sum(duration_us) AS BIGINT) AS duration_us
FROM servers GROUP BY workload
