-- The twentieth of each state and class with the least digests.
-- uses: latest_sightings
SELECT cnpj, uf, classe_posto, count(*) OVER stratum AS stratum_size,
    stratum_size / ceil(stratum_size / 20) AS weight
FROM latest_sightings
WINDOW stratum AS (PARTITION BY uf, classe_posto)
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit:' || cnpj)) <= ceil(stratum_size / 20)
