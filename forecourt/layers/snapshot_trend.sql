-- Totals per snapshot date.
-- uses: silver_rows
SELECT data_obtencao_anp, count(DISTINCT cnpj) AS qtd_postos, sum(tancagem_volume) AS capacidade_total,
    count(DISTINCT cnpj) FILTER (data_vinculacao = data_obtencao_anp) AS novos_postos
FROM silver_rows
GROUP BY data_obtencao_anp
