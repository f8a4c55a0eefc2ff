-- How many pages each run should fetch, and why.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE json_type(body) WHEN 'OBJECT' THEN body::JSON END END AS doc
    FROM api_probes
), totals AS (
    SELECT *,
        [
            try_cast(regexp_extract(number::VARCHAR, '^-?\d+$') AS BIGINT)
            FOR number IN json_extract(doc -> 'searchPageFilter', ['totalPagina', 'totalRegistro', 'tamanhoPagina'])
        ] AS numbers,
        CASE
            WHEN http_status IS NULL OR http_status >= 400 OR doc IS NULL THEN 'error'
            WHEN json_type(doc, '$.searchPageFilter') <> 'OBJECT' THEN 'error'
            WHEN numbers[1] <> 0 THEN 'pages'
            WHEN coalesce(numbers[2], 0) = 0 THEN 'default'
            WHEN coalesce(numbers[3], 0) = 0 AND json_type(doc, '$.data') = 'NULL' THEN 'error'
            ELSE 'records'
        END AS basis
    FROM parsed
)
SELECT run_id, uf, timezone('UTC', started_at)::DATE AS ingestion_date, basis,
    CASE http_status WHEN 200 THEN numbers[2] END AS announced,
    CASE basis
        WHEN 'error' THEN 100
        WHEN 'default' THEN 500
        WHEN 'pages' THEN numbers[1]
        ELSE ceil(numbers[2] / coalesce(nullif(numbers[3], 0), nullif(json_array_length(doc, '$.data'), 0), 100))
    END::BIGINT AS pages
FROM totals
