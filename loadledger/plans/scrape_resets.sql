-- Polls at which a server was reloaded.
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
)
SELECT instance_id, scraped_at, previous_scraped_at FROM resets
