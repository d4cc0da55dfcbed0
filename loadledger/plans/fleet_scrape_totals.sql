-- Fleet-wide load per name over the polled period.
WITH scr AS (SELECT DISTINCT ON (instance_id, scraped_at, workload) * FROM summary_scrapes),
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
)
SELECT workload, CAST(count(*) AS BIGINT) AS servers,
       CAST(sum(added_queries) AS BIGINT) AS added_queries, CAST(sum(added_rows_examined) AS BIGINT) AS added_rows_examined,
       CAST(sum(added_rows_sent) AS BIGINT) AS added_rows_sent, CAST(sum(added_rows_affected) AS BIGINT) AS added_rows_affected,
       CAST(sum(added_duration_us) AS BIGINT) AS added_duration_us
FROM increase GROUP BY workload
