-- Capacities over three interquartile ranges beyond their peers' quartiles.
SELECT *, if(tancagem_volume < q1, 'low', 'high') AS side
FROM (
    SELECT cnpj, produto_nome, data_obtencao_anp, tancagem_volume,
        quantile_cont(tancagem_volume, 0.25) OVER peers AS q1,
        quantile_cont(tancagem_volume, 0.75) OVER peers AS q3
    FROM station_products
    WHERE isfinite(tancagem_volume)
    WINDOW peers AS (PARTITION BY produto_nome, unidade_medida_tancagem, classe_posto)
)
WHERE tancagem_volume NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
