-- How many stations of each city have a readable position.
-- uses: geo_enrich
SELECT uf, municipio, count(DISTINCT cnpj) AS total_postos,
    count(DISTINCT cnpj) FILTER (latitude_mapa + longitude_mapa IS NOT NULL) AS postos_geo_validos,
    avg(estimativa_acuracia_metros) AS acuracia_media_metros,
    if(total_postos = 0, 0, 100 * postos_geo_validos / total_postos) AS percentual_geo_valido
FROM geo_enrich
GROUP BY uf, municipio
