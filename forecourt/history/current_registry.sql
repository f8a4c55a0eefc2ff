-- Each station as last seen.
-- uses: sightings
SELECT cnpj, razao_social, uf, municipio, distribuidora, capacity, nozzles,
    coalesce(array_to_string(list_sort(list_distinct(fuels)), ', '), '') AS products,
    min(seen_on) OVER station AS first_seen, seen_on AS last_seen, count(*) OVER station AS sightings
FROM sightings
WINDOW station AS (PARTITION BY cnpj)
QUALIFY seen_on = max(seen_on) OVER station
