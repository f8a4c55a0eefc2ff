-- Capacity in one unit per date, state and fuel.
SELECT data_obtencao_anp, uf, produto_nome, sum(tancagem_volume / per_m3) AS capacity_m3,
    sum(tancagem_volume) AS capacity_as_reported,
    count(tancagem_volume) FILTER (per_m3 = 1000) AS litre_rows,
    count(tancagem_volume) FILTER (per_m3 IS NULL) AS unconverted_rows
FROM station_products
LEFT JOIN (VALUES ('M³', 1), ('M3', 1), ('L', 1000), ('LITROS', 1000)) AS units (unit, per_m3)
    ON unit = unidade_medida_tancagem
GROUP BY ALL
