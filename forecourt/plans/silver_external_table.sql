-- One state's totals per date and city.
SELECT data_obtencao_anp, municipio, uf, count(*) AS row_count, count(DISTINCT cnpj) AS qtd_postos,
    sum(tancagem_volume) AS capacidade_total
FROM station_products
WHERE uf = 'AL'
GROUP BY ALL
