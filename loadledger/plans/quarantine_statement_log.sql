-- Events of missing or unknown kind.
SELECT seq, instance_id, event_kind, query_text, status, rows_examined, rows_sent, rows_affected, start_ts, end_ts, CASE WHEN event_kind IS NULL THEN 'missing_event_kind' ELSE 'unknown_event_kind' END AS reason
FROM (SELECT DISTINCT ON (instance_id, seq) * FROM statement_log)
WHERE event_kind IS NULL OR event_kind NOT IN ('START', 'STATUS_END', 'NESTED_START', 'NESTED_STATUS_END')
