-- Each distributor's monthly share and rank per state.
-- uses: sightings
WITH shares AS (
    SELECT month_start, uf, distribuidora, count(*) AS stations,
        100 * count(*) / sum(count(*)) OVER market AS share,
        (rank() OVER (market ORDER BY count(*) DESC))::INTEGER AS share_rank
    FROM (SELECT * FROM sightings QUALIFY seen_on = max(seen_on) OVER (PARTITION BY cnpj, month_start))
    GROUP BY month_start, uf, distribuidora
    WINDOW market AS (PARTITION BY month_start, uf)
)
SELECT later.*, earlier.share AS previous_share
FROM shares AS later
LEFT JOIN shares AS earlier
    ON earlier.month_start + INTERVAL 1 MONTH = later.month_start
    AND earlier.uf IS NOT DISTINCT FROM later.uf
    AND earlier.distribuidora IS NOT DISTINCT FROM later.distribuidora
