-- Totals per date for every subset of the three filters.
SELECT data_obtencao_anp, grouping(uf, distribuidora, produto_nome)::INTEGER AS rolled_up,
    uf, distribuidora, produto_nome, count(DISTINCT cnpj) AS qtd_postos,
    sum(tancagem_volume) AS capacidade_total, sum(quantidade_bicos)::BIGINT AS bicos_total
FROM station_products
GROUP BY data_obtencao_anp, CUBE (uf, distribuidora, produto_nome)
