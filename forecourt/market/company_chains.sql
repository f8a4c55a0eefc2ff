-- The companies with at least two stations.
-- uses: latest_sightings
SELECT digits[:8] AS company, count(*) AS stations, count(DISTINCT uf) AS states,
    count(DISTINCT (uf, municipio)) FILTER (uf IS NOT NULL AND municipio IS NOT NULL) AS cities,
    count(DISTINCT distribuidora) AS brands, sum(capacity) AS capacity,
    rank() OVER (ORDER BY count(*) DESC) AS size_rank
FROM (SELECT *, regexp_replace(cnpj, '\D', '', 'g') AS digits FROM latest_sightings)
WHERE length(digits) = 14
GROUP BY company
HAVING count(*) > 1
