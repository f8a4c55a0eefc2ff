-- Monthly switches between distributors.
-- uses: sightings
SELECT month_start, from_brand, distribuidora AS to_brand, count(*) AS switches,
    count(DISTINCT cnpj) AS stations, sum(capacity) AS capacity_moved
FROM (
    SELECT *, lag(distribuidora) OVER (PARTITION BY cnpj ORDER BY seen_on) AS from_brand
    FROM sightings
    WHERE distribuidora <> ''
)
WHERE from_brand <> distribuidora
GROUP BY ALL
