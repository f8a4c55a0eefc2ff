-- Stations whose state differs from that of most stations in their postcode sector.
-- uses: latest_sightings
WITH placed AS (
    SELECT cnpj, cep, uf, cep[:5] AS sector, if(uf IN (SELECT uf FROM state_bounds), uf, NULL) AS vote
    FROM latest_sightings
    WHERE regexp_full_match(cep, '\d{5}-?\d{3}')
), polled AS (
    SELECT *, mode(vote) OVER (PARTITION BY sector) AS suggested_uf FROM placed
)
SELECT cnpj, cep, uf, suggested_uf,
    count(*) FILTER (vote = suggested_uf) OVER (PARTITION BY sector) AS agreeing,
    count(vote) OVER (PARTITION BY sector) AS voters
FROM polled
QUALIFY agreeing >= 3 AND 2 * agreeing > voters AND uf IS DISTINCT FROM suggested_uf
