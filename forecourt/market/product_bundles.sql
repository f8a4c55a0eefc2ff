-- Every subset of every station's fuels, kept if 2 percent of the stations have it.
-- uses: latest_sightings
WITH RECURSIVE sold AS (
    SELECT *, count(*) OVER (PARTITION BY fuel) / baskets AS fuel_support
    FROM (SELECT cnpj, count(*) OVER () AS baskets, unnest(fuels) AS fuel FROM latest_sightings)
    WHERE fuel <> ''
), subsets AS (
    SELECT cnpj, baskets, [fuel] AS items, fuel_support AS by_chance FROM sold
    UNION ALL
    SELECT cnpj, baskets, list_append(items, fuel), by_chance * fuel_support
    FROM subsets JOIN sold USING (cnpj, baskets)
    WHERE fuel > items[-1]
)
SELECT array_to_string(items, ', ') AS bundle, len(items)::INTEGER AS bundle_size, count(*) AS stations,
    count(*) / baskets AS support, support / max(by_chance) AS lift
FROM subsets
WHERE len(items) > 1
GROUP BY items, baskets
HAVING 50 * count(*) >= baskets
