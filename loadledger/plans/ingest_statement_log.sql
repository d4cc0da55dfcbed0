-- Curated log: one row per event of a known kind.
SELECT seq, instance_id, event_kind, query_text, status, rows_examined, rows_sent, rows_affected, start_ts, end_ts, CAST(end_ts AS DATE) AS day FROM (SELECT DISTINCT ON (instance_id, seq) * FROM statement_log) WHERE event_kind IN ('START', 'STATUS_END', 'NESTED_START', 'NESTED_STATUS_END')
