-- Each distributor's share of a state.
SELECT *,
    if(sum(qtd_postos) OVER state = 0, 0, 100 * qtd_postos / sum(qtd_postos) OVER state) AS share_postos,
    if(
        sum(capacidade_total) OVER state = 0, 0, 100 * capacidade_total / sum(capacidade_total) OVER state
    ) AS share_capacidade
FROM (
    SELECT uf, distribuidora, count(DISTINCT cnpj) AS qtd_postos, sum(tancagem_volume) AS capacidade_total
    FROM station_products
    GROUP BY ALL
)
WINDOW state AS (PARTITION BY uf)
