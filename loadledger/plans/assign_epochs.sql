-- Events inside a load, with its number.
WITH markers AS (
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
events AS (SELECT DISTINCT instance_id, seq FROM statement_log)
SELECT v.instance_id, v.seq, e.epoch FROM events v JOIN epochs e
  ON v.instance_id = e.instance_id AND v.seq >= e.load_seq AND (e.end_seq IS NULL OR v.seq < e.end_seq)
