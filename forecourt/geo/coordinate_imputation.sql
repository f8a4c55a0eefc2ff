-- The median position of each unlocated station's district, or else of its city.
-- uses: latest_sightings
WITH districts AS (
    SELECT uf, municipio, bairro, ('bairro', count(*), median(latitude), median(longitude)) AS stand_in
    FROM latest_sightings
    WHERE located AND uf <> '' AND municipio <> '' AND bairro <> ''
    GROUP BY ALL
), cities AS (
    SELECT uf, municipio, ('municipio', count(*), median(latitude), median(longitude)) AS stand_in
    FROM latest_sightings
    WHERE located AND uf <> '' AND municipio <> ''
    GROUP BY ALL
)
SELECT cnpj, best[1] AS basis, best[2] AS donors, best[3] AS latitude, best[4] AS longitude
FROM (
    SELECT cnpj, coalesce(districts.stand_in, cities.stand_in, ('none', 0, NULL, NULL)) AS best
    FROM latest_sightings
    LEFT JOIN districts USING (uf, municipio, bairro)
    LEFT JOIN cities USING (uf, municipio)
    WHERE NOT located
)
