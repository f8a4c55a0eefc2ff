-- The three brands with the most stations per city and fuel.
SELECT uf, municipio, produto_nome,
    (row_number() OVER (
        PARTITION BY uf, municipio, produto_nome ORDER BY count(DISTINCT cnpj) DESC, distribuidora
    ))::INTEGER AS place,
    distribuidora, count(DISTINCT cnpj) AS stations, sum(tancagem_volume) AS capacity
FROM (
    SELECT *
    FROM station_products
    WHERE cnpj IS NOT NULL
    QUALIFY data_obtencao_anp = max(data_obtencao_anp) OVER (PARTITION BY cnpj)
)
WHERE distribuidora NOT IN ('', 'BANDEIRA BRANCA')
GROUP BY uf, municipio, produto_nome, distribuidora
QUALIFY place <= 3
