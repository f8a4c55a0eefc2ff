-- Located sightings more than half a kilometre from the one before.
-- uses: sightings
SELECT cnpj, data_obtencao_anp, lag(seen_on) OVER dates AS previous_date, latitude, longitude,
    2 * 6371 * asin(sqrt(
        pow(sin(radians(latitude - lag(latitude) OVER dates) / 2), 2)
        + cos(radians(latitude)) * cos(radians(lag(latitude) OVER dates))
            * pow(sin(radians(longitude - lag(longitude) OVER dates) / 2), 2)
    )) AS distance_km,
    [uf, municipio] IS DISTINCT FROM lag([uf, municipio]) OVER dates AS city_changed
FROM sightings
WHERE located
WINDOW dates AS (PARTITION BY cnpj ORDER BY seen_on)
QUALIFY distance_km > 0.5
