-- The capacity table worked out afresh from the merged silver rows.
-- uses: silver_upsert
SELECT uf, municipio, produto_nome, count(DISTINCT cnpj) AS qtd_postos,
    sum(tancagem_volume) AS capacidade_estatica_total,
    if(qtd_postos = 0, 0, capacidade_estatica_total / qtd_postos) AS capacidade_media_por_posto
FROM silver_upsert
GROUP BY uf, municipio, produto_nome
