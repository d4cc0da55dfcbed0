-- Every stored log row, as stored.
SELECT seq, instance_id, event_kind, query_text, status, rows_examined, rows_sent, rows_affected, start_ts, end_ts FROM statement_log
