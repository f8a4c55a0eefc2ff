-- Runs of interdicted sightings. Those of one run share the date on which it was lifted.
-- uses: sightings
WITH marked AS (
    SELECT *, coalesce(regexp_matches(status_sigaf, '[^ ]'), false) AS interdicted,
        min(if(interdicted, NULL, seen_on)) OVER (PARTITION BY cnpj ORDER BY seen_on DESC) AS lifted_date
    FROM sightings
)
SELECT cnpj, min(seen_on) AS start_date, max(seen_on) AS last_date, lifted_date, count(*) AS sightings,
    first(status_sigaf ORDER BY seen_on) AS first_status, first(capacity ORDER BY seen_on) AS capacity
FROM marked
WHERE interdicted
GROUP BY cnpj, lifted_date
