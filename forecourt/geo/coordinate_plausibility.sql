-- The first reading of each station's degrees that fits its state.
-- uses: latest_sightings
WITH tried AS (
    SELECT cnpj, uf, lat_min, latitude + longitude IS NULL AS unreadable, [
        reading
        FOR reading IN [
            ('inside', latitude, longitude), ('swapped', longitude, latitude),
            ('sign_flipped', -latitude, longitude), ('sign_flipped', latitude, -longitude),
            ('sign_flipped', -latitude, -longitude)
        ]
        IF reading[2] BETWEEN lat_min AND lat_max AND reading[3] BETWEEN lon_min AND lon_max
    ][1] AS fit
    FROM latest_sightings LEFT JOIN state_bounds USING (uf)
)
SELECT cnpj, uf,
    CASE
        WHEN unreadable THEN 'unreadable'
        WHEN lat_min IS NULL THEN 'unknown_state'
        ELSE coalesce(fit[1], 'outside')
    END AS verdict,
    fit[2] AS latitude, fit[3] AS longitude
FROM tried
