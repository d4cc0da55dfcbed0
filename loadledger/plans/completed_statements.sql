-- Top-level completions, redeliveries once.
WITH completions AS (
    SELECT DISTINCT ON (instance_id, seq) *
    FROM statement_log
    WHERE event_kind = 'STATUS_END'
)
SELECT seq, instance_id, event_kind, query_text, status, rows_examined, rows_sent, rows_affected, start_ts, end_ts FROM completions
