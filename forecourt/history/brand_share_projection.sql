-- National shares over 24 months of switching at the observed rates.
-- uses: sightings
WITH RECURSIVE months AS (
    SELECT cnpj, month_start, distribuidora, seen_on = max(seen_on) OVER (PARTITION BY cnpj) AS is_last
    FROM sightings
    WHERE distribuidora <> ''
    QUALIFY seen_on = max(seen_on) OVER (PARTITION BY cnpj, month_start)
), rates AS (
    SELECT a.distribuidora, b.distribuidora AS successor,
        count(*) / sum(count(*)) OVER (PARTITION BY a.distribuidora) AS rate
    FROM months AS a JOIN months AS b ON a.cnpj = b.cnpj AND a.month_start + INTERVAL 1 MONTH = b.month_start
    GROUP BY 1, 2
), steps AS (
    SELECT 0 AS months_ahead, distribuidora,
        100 * count(*) FILTER (is_last) / (SELECT count(DISTINCT cnpj) FROM months) AS share
    FROM months
    GROUP BY distribuidora
    UNION ALL
    SELECT months_ahead + 1, receiver, sum(amount)
    FROM (
        SELECT months_ahead, unnest([coalesce(successor, distribuidora), distribuidora]) AS receiver,
            unnest([share * coalesce(rate, 1), 0]) AS amount
        FROM steps LEFT JOIN rates USING (distribuidora)
        WHERE months_ahead < 24
    )
    GROUP BY 1, 2
)
SELECT * FROM steps
