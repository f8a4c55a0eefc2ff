-- The best copy of each station, fuel and snapshot date.
-- uses: product_rows
SELECT * EXCLUDE (position)
FROM (
    SELECT DISTINCT ON (cnpj, produto_nome, data_obtencao_anp) *
    FROM (SELECT * EXCLUDE (record) FROM product_rows)
    ORDER BY ingestion_at DESC NULLS LAST, COLUMNS(*) NULLS FIRST
)
