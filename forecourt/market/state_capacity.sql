-- Stations and capacity per state.
SELECT uf, count(DISTINCT cnpj) AS qtd_postos, sum(tancagem_volume) AS capacidade_total
FROM station_products
GROUP BY uf
