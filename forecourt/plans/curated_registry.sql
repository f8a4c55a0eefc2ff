-- Each station as last seen, after the repairs of state, city, tax id, position and unit.
-- uses: latest_sightings, state_suggestions
WITH spellings AS (
    SELECT nullif(coalesce(suggested_uf, p.uf), '') AS state, municipio, count(DISTINCT cnpj) AS stations,
        trim(regexp_replace(upper(strip_accents(municipio)), '[ \t\n\r\xa0]+', ' ', 'g'), ' ') AS folded
    FROM station_products p LEFT JOIN state_suggestions USING (cnpj)
    GROUP BY state, municipio
), cities AS (
    SELECT *, first(municipio) OVER (PARTITION BY state, folded ORDER BY stations DESC, municipio) AS canonical
    FROM spellings
), capacities AS (
    SELECT cnpj, data_obtencao_anp AS last_seen, sum(tancagem_volume / per_m3) AS capacity_m3
    FROM station_products
    JOIN (VALUES ('M³', 1), ('M3', 1), ('L', 1000), ('LITROS', 1000)) AS units (unit, per_m3)
        ON unit = unidade_medida_tancagem
    GROUP BY ALL
), tried AS (
    SELECT cnpj, regexp_replace(cnpj, '\D', '', 'g') AS digits, state AS uf, canonical AS municipio, bairro,
        distribuidora, seen_on AS last_seen, [
            reading
            FOR reading IN [
                ('inside', latitude, longitude), ('swapped', longitude, latitude),
                ('sign_flipped', -latitude, longitude), ('sign_flipped', latitude, -longitude),
                ('sign_flipped', -latitude, -longitude)
            ]
            IF reading[2] BETWEEN lat_min AND lat_max AND reading[3] BETWEEN lon_min AND lon_max
        ][1] AS fit
    FROM latest_sightings s
    LEFT JOIN state_suggestions USING (cnpj)
    JOIN cities ON state IS NOT DISTINCT FROM nullif(coalesce(suggested_uf, s.uf), '')
        AND cities.municipio IS NOT DISTINCT FROM s.municipio
    LEFT JOIN state_bounds ON state_bounds.uf = state
), district_medians AS (
    SELECT uf, municipio, bairro, ('bairro', median(fit[2]), median(fit[3])) AS of_district
    FROM tried
    WHERE fit IS NOT NULL AND municipio <> '' AND bairro <> ''
    GROUP BY ALL
), city_medians AS (
    SELECT uf, municipio, ('municipio', median(fit[2]), median(fit[3])) AS of_city
    FROM tried
    WHERE fit IS NOT NULL AND municipio <> ''
    GROUP BY ALL
)
SELECT cnpj,
    CASE
        WHEN length(digits) <> 14 THEN NULL
        WHEN digits[13:] = array_to_string([
            list_sum([digits[i]::INTEGER * weights[i] FOR i IN range(1, len(weights) + 1)]) * 10 % 11 % 10
            FOR weights IN [[5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]]
        ], '') THEN digits
    END AS tax_id,
    uf, municipio, bairro, distribuidora, last_seen, best[2] AS latitude, best[3] AS longitude,
    best[1] AS position_basis, capacity_m3
FROM (
    SELECT *, coalesce(fit, of_district, of_city, ('none', NULL, NULL)) AS best
    FROM tried
    LEFT JOIN district_medians USING (uf, municipio, bairro)
    LEFT JOIN city_medians USING (uf, municipio)
    LEFT JOIN capacities USING (cnpj, last_seen)
)
