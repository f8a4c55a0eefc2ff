-- One row per record of every answer.
-- uses: answers
SELECT *, record ->> 'cnpj' AS cnpj
FROM (
    SELECT run_id, page_no, response_id, attempt, fetched_at,
        (generate_subscripts(records, 1) - 1)::INTEGER AS position, unnest(records) AS record
    FROM answers
)
