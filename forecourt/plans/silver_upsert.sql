-- Stored and incoming rows merged: the later download wins, and the stored row on a tie.
-- uses: geo_enrich, silver_backfill
WITH offered AS (
    SELECT *, true AS is_new FROM silver_backfill
    UNION ALL
    SELECT cnpj, produto_nome, data_obtencao_anp, nullif(uf, ''), municipio, distribuidora,
        tancagem_volume, quantidade_bicos, latitude_mapa, longitude_mapa, ingestion_at, false
    FROM geo_enrich
)
SELECT * EXCLUDE (is_new),
    CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER copies = 1 THEN 'inserted' ELSE 'updated' END AS action
FROM offered
WINDOW copies AS (PARTITION BY cnpj, produto_nome, data_obtencao_anp)
QUALIFY row_number() OVER (copies ORDER BY ingestion_at DESC NULLS LAST, is_new) = 1
