-- Each silver partition after one date was reloaded.
-- uses: stored_silver, silver_backfill
WITH offered AS (
    SELECT uf, data_obtencao_anp, cnpj, tancagem_volume, true AS replaced
    FROM silver_backfill
    WHERE data_obtencao_anp = DATE '2025-12-01'
    UNION ALL
    SELECT uf, data_obtencao_anp, cnpj, tancagem_volume, false FROM stored_silver
)
SELECT uf, data_obtencao_anp, replaced, count(*) AS row_count, count(DISTINCT cnpj) AS qtd_postos,
    sum(tancagem_volume) AS capacidade_total
FROM offered
GROUP BY uf, data_obtencao_anp, replaced
QUALIFY replaced = bool_or(replaced) OVER (PARTITION BY uf, data_obtencao_anp)
