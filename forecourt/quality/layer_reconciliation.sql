-- Where each day's lines go on their way to silver.
-- uses: source_records=parsed_lines, product_rows
WITH kept AS (
    SELECT record.ingestion_date, count(DISTINCT (cnpj, produto_nome, data_obtencao_anp)) AS keys
    FROM product_rows
    GROUP BY ALL
)
SELECT ingestion_date, count(*) AS line_count, count(*) FILTER (line_status <> 'ok') AS unreadable,
    count(*) FILTER (line_status = 'ok' AND coalesce(len(produtos), 0) = 0) AS without_products,
    coalesce(sum(len(produtos)), 0)::BIGINT AS product_rows, coalesce(max(keys), 0) AS silver_rows,
    product_rows - silver_rows AS duplicate_rows, count(DISTINCT cnpj) AS stations_read,
    stations_read - count(DISTINCT cnpj) FILTER (len(produtos) > 0) AS stations_lost
FROM source_records LEFT JOIN kept USING (ingestion_date)
GROUP BY ingestion_date
