-- Loads with their bounds and completions.
WITH completions AS (
    SELECT DISTINCT ON (instance_id, seq) *
    FROM statement_log
    WHERE event_kind = 'STATUS_END'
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
)
SELECT e.instance_id, e.epoch, e.load_seq, e.end_seq, e.end_action,
       CAST(count(c.seq) AS BIGINT) AS completions
FROM epochs e LEFT JOIN completions c
  ON c.instance_id = e.instance_id AND c.seq >= e.load_seq AND (e.end_seq IS NULL OR c.seq < e.end_seq)
GROUP BY ALL
