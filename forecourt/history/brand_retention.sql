-- What became of each cohort of stations.
-- uses: sightings
WITH lives AS (
    SELECT first(distribuidora ORDER BY seen_on) AS first_brand,
        year(first(data_vinculacao ORDER BY seen_on))::INTEGER AS affiliation_year,
        last(distribuidora ORDER BY seen_on) IS DISTINCT FROM first_brand AS moved,
        max(max(seen_on)) OVER () - max(seen_on) > 90 AS vanished
    FROM sightings
    GROUP BY cnpj
)
SELECT first_brand AS distribuidora, affiliation_year, count(*) AS stations,
    count(*) FILTER (vanished) AS gone, count(*) FILTER (NOT vanished AND NOT moved) AS retained,
    count(*) FILTER (NOT vanished AND moved) AS switched
FROM lives
GROUP BY ALL
