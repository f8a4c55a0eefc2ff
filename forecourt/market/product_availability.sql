-- The stations that sell each family of fuel, per city.
-- uses: latest_sightings
SELECT uf, municipio, count(*) AS stations, count(*) FILTER (offer LIKE '%GASOLINA%') AS gasolina,
    count(*) FILTER (offer LIKE '%ETANOL%') AS etanol, count(*) FILTER (offer LIKE '%DIESEL%') AS diesel,
    count(*) FILTER (offer LIKE '%GNV%') AS gnv,
    count(*) FILTER (offer LIKE '%GASOLINA%' AND offer LIKE '%ETANOL%' AND offer LIKE '%DIESEL%') AS all_liquid
FROM (SELECT uf, municipio, array_to_string(fuels, '|') AS offer FROM latest_sightings)
GROUP BY uf, municipio
