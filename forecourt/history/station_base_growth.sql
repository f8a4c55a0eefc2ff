-- Each state's stations by month.
-- uses: sightings
WITH lives AS (
    SELECT last(uf ORDER BY seen_on) AS uf, min(month_start) AS opened, max(month_start) AS closed
    FROM sightings
    GROUP BY cnpj
)
SELECT uf, month_start, count(*) FILTER (opened = month_start) AS first_seen,
    count(*) FILTER (closed = month_start) AS last_seen,
    count(*) FILTER (opened <= month_start AND closed >= month_start) AS active,
    count(*) FILTER (opened <= month_start) AS ever_seen
FROM (SELECT *, unnest((SELECT list(DISTINCT month_start) FROM sightings)) AS month_start FROM lives)
GROUP BY uf, month_start
