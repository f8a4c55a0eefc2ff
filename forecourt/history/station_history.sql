-- The versions of each station.
-- uses: sightings
WITH marked AS (
    SELECT *, [razao_social, uf, municipio, distribuidora, classe_posto] AS traits,
        traits IS DISTINCT FROM lag(traits) OVER (PARTITION BY cnpj ORDER BY seen_on) AS starts
    FROM sightings
), numbered AS (
    SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY cnpj ORDER BY seen_on))::INTEGER AS version_no
    FROM marked
)
SELECT cnpj, version_no, razao_social, uf, municipio, distribuidora, classe_posto,
    min(seen_on) AS valid_from,
    lead(min(seen_on)) OVER (PARTITION BY cnpj ORDER BY version_no) AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY cnpj, version_no, razao_social, uf, municipio, distribuidora, classe_posto
