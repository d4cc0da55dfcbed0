-- Average cost of a statement shape on a day, and on all days before.
WITH completions AS (
    SELECT DISTINCT ON (instance_id, seq) *
    FROM statement_log
    WHERE event_kind = 'STATUS_END'
),
tagged AS (
    SELECT *,
           nullif(regexp_extract(
               array_to_string(regexp_extract_all(split_part(query_text, chr(0), 1), '/\*[^\r\n]*?\*/'), ' '),
               'WORKLOAD_NAME=([A-Za-z0-9_:./\\-]+)', 1), '') AS tag
    FROM completions
),
facts AS (
    SELECT instance_id, seq, end_ts, tag,
           coalesce(tag, '__UNSPECIFIED__') AS workload,
           coalesce(rows_examined, 0) AS rows_examined,
           coalesce(rows_sent, 0) AS rows_sent,
           CASE WHEN status = 'OK' THEN coalesce(rows_affected, 0) ELSE 0 END AS rows_affected,
           coalesce(date_diff('microsecond', start_ts, end_ts), 0) AS duration_us
    FROM tagged
),
shaped AS (
    SELECT c.instance_id, c.seq, f.workload, f.rows_examined, f.rows_sent, f.rows_affected, f.duration_us, c.start_ts, c.end_ts,
           trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
               regexp_replace(split_part(c.query_text, chr(0), 1), '/\*[^\r\n]*?\*/', ' ', 'g'),
               '([0-9]|''([^''\\]|\\(?s:.))*(''|\\?\z)|"([^"\\]|\\(?s:.))*("|\\?\z))+', '?', 'g'),
               '[ \t\r\n]+', ' ', 'g'),
               '\?( *, *\?)+', '?', 'g'), '\(\?\)( *, *\(\?\))+', '(?)', 'g'), ' ') AS shape
    FROM completions c JOIN facts f USING (instance_id, seq)
    WHERE c.query_text IS NOT NULL
),
timed AS (SELECT *, CAST(end_ts AS DATE) AS day FROM shaped WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL),
days AS (SELECT workload, shape, day, count(*) AS executions, avg(duration_us) AS us, avg(rows_examined) AS examined FROM timed GROUP BY ALL),
history AS (
    SELECT d.workload, d.shape, d.day, d.executions, d.us, d.examined, count(*) AS earlier, avg(t.duration_us) AS earlier_us, avg(t.rows_examined) AS earlier_examined
    FROM days d JOIN timed t ON t.workload = d.workload AND t.shape = d.shape AND t.day < d.day
    GROUP BY ALL
)
SELECT workload, shape, day, executions, us AS avg_duration_us, examined AS avg_rows_examined,
       earlier AS earlier_executions, earlier_us AS earlier_avg_duration_us, earlier_examined AS earlier_avg_rows_examined,
       CASE WHEN earlier_us > 0 THEN us / earlier_us END AS duration_growth,
       CASE WHEN earlier_examined > 0 THEN examined / earlier_examined END AS rows_growth
FROM history
