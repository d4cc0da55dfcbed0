-- Each polled server's latest poll.
WITH scr AS (SELECT DISTINCT ON (instance_id, scraped_at, workload) * FROM summary_scrapes)
SELECT instance_id, scraped_at, workload, count_queries, sum_rows_examined, sum_rows_sent, sum_rows_affected, sum_duration_us FROM scr s WHERE scraped_at = (SELECT max(scraped_at) FROM scr t WHERE t.instance_id = s.instance_id)
