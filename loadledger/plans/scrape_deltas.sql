-- Growth of each polled row since its previous poll.
WITH scr AS (SELECT DISTINCT ON (instance_id, scraped_at, workload) * FROM summary_scrapes)
SELECT instance_id, workload, scraped_at,
       count_queries - lag(count_queries, 1, 0) OVER w AS delta_count_queries,
       sum_rows_examined - lag(sum_rows_examined, 1, 0) OVER w AS delta_rows_examined,
       sum_rows_sent - lag(sum_rows_sent, 1, 0) OVER w AS delta_rows_sent,
       sum_rows_affected - lag(sum_rows_affected, 1, 0) OVER w AS delta_rows_affected,
       sum_duration_us - lag(sum_duration_us, 1, 0) OVER w AS delta_duration_us
FROM scr WINDOW w AS (PARTITION BY instance_id, workload ORDER BY scraped_at)
