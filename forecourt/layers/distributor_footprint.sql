-- Each distributor's presence per city.
-- uses: silver_rows
SELECT distribuidora, uf, municipio, count(DISTINCT cnpj) AS qtd_postos,
    sum(tancagem_volume) AS capacidade_total,
    if(qtd_postos = 0, 0, sum(quantidade_bicos) / qtd_postos) AS media_bicos_por_posto,
    coalesce(string_agg(DISTINCT produto_nome, ', ' ORDER BY produto_nome), '') AS mix_produtos
FROM silver_rows
GROUP BY distribuidora, uf, municipio
