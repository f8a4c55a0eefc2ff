-- One uncleaned row per product entry.
-- uses: source_records
SELECT record_id, (generate_subscripts(produtos, 1) - 1)::INTEGER AS position, cnpj,
    unnest(produtos, recursive := true)
FROM source_records
