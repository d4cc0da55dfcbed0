-- Block comments of each completion, left to right.
WITH completions AS (
    SELECT DISTINCT ON (instance_id, seq) *
    FROM statement_log
    WHERE event_kind = 'STATUS_END'
),
c AS (
    SELECT instance_id, seq,
           regexp_extract_all(split_part(query_text, chr(0), 1), '/\*[^\r\n]*?\*/') AS comments
    FROM completions WHERE query_text IS NOT NULL
)
SELECT instance_id, seq, CAST(generate_subscripts(comments, 1) - 1 AS INTEGER) AS pos, unnest(comments) AS comment FROM c
