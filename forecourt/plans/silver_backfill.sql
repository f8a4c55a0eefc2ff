-- The main columns of the best copies across all days.
-- uses: loaded_silver
SELECT cnpj, produto_nome, data_obtencao_anp, uf, municipio, distribuidora, tancagem_volume,
    quantidade_bicos, latitude, longitude, ingestion_at
FROM loaded_silver
