-- The largest share and the sum of squared shares per city.
-- uses: latest_sightings
SELECT uf, municipio, sum(size)::BIGINT AS stations, count(*) AS competitors, max(share) AS top_share,
    sum(share * share) AS hhi
FROM (
    SELECT uf, municipio, count(*) AS size,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY uf, municipio) AS share
    FROM latest_sightings
    GROUP BY uf, municipio, brand, if(brand IS NULL, cnpj, NULL)
)
GROUP BY uf, municipio
