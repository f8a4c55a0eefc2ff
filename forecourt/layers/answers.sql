-- Each distinct recorded answer with its place among the page's answers, its records and its outcome.
WITH parsed AS (
    SELECT DISTINCT *,
        CASE WHEN json_valid(body) THEN CASE json_type(body) WHEN 'OBJECT' THEN body::JSON END END AS doc
    FROM api_pages
), listed AS (
    SELECT *, coalesce(CASE http_status WHEN 200 THEN json_extract(doc, '$.data[*]') END, []) AS elements
    FROM parsed
), cut AS (
    SELECT *, elements[:list_position([json_type(e) = 'OBJECT' FOR e IN elements] || [false], false) - 1] AS records
    FROM listed
)
SELECT * EXCLUDE (body, doc),
    (row_number() OVER (PARTITION BY run_id, page_no ORDER BY response_id))::INTEGER AS attempt,
    CASE
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN doc IS NULL THEN 'invalid'
        WHEN len(records) = 0 THEN 'empty'
        ELSE 'ok'
    END AS outcome
FROM cut
