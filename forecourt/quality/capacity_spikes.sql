-- Readings ten times above or below the two equal readings around them.
WITH readings AS (
    SELECT cnpj, produto_nome, data_obtencao_anp,
        CASE
            WHEN unidade_medida_tancagem IN ('M³', 'M3') THEN tancagem_volume
            WHEN unidade_medida_tancagem IN ('L', 'LITROS') THEN tancagem_volume / 1000
        END AS reported_m3
    FROM station_products
    WHERE cnpj IS NOT NULL AND produto_nome IS NOT NULL AND data_obtencao_anp IS NOT NULL
)
SELECT *, lag(reported_m3) OVER tank AS usual_m3
FROM readings
WHERE isfinite(reported_m3)
WINDOW tank AS (PARTITION BY cnpj, produto_nome ORDER BY data_obtencao_anp)
QUALIFY usual_m3 = lead(reported_m3) OVER tank AND usual_m3 > 0
    AND (reported_m3 >= usual_m3 * 10 OR reported_m3 * 10 <= usual_m3)
