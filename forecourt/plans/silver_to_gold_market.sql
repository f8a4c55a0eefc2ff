-- Totals per state of the map table and the market table.
-- uses: silver_rows=stored_silver, station_geography, distributor_market
SELECT 'geografia_postos' AS table_name, uf, count(*) AS row_count,
    count(latitude_mapa + longitude_mapa) AS mapped_rows, NULL::BIGINT AS station_sum,
    sum(tancagem_total_posto) AS capacity
FROM station_geography
GROUP BY uf
UNION ALL
SELECT 'mercado_distribuidoras', uf, count(*), NULL, sum(qtd_postos)::BIGINT, sum(capacidade_estatica_total)
FROM distributor_market
GROUP BY uf
