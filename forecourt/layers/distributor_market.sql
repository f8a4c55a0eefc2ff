-- The market per city, distributor and fuel.
-- uses: silver_rows
SELECT uf, municipio, distribuidora, produto_nome, count(DISTINCT cnpj) AS qtd_postos,
    sum(tancagem_volume) AS capacidade_estatica_total, avg(quantidade_bicos) AS media_bicos_por_posto
FROM silver_rows
GROUP BY ALL
