-- The overlap of each two brands' sets of cities.
-- uses: latest_sightings
WITH presence AS (
    SELECT uf, municipio, brand, count(*) OVER (PARTITION BY brand) AS cities
    FROM latest_sightings
    WHERE uf <> '' AND municipio <> '' AND brand IS NOT NULL
    GROUP BY uf, municipio, brand
)
SELECT a.brand AS brand_a, b.brand AS brand_b, a.cities AS cities_a, b.cities AS cities_b,
    count(*) AS shared_cities, count(*) / (a.cities + b.cities - count(*)) AS jaccard
FROM presence AS a JOIN presence AS b USING (uf, municipio)
WHERE a.brand < b.brand
GROUP BY 1, 2, 3, 4
