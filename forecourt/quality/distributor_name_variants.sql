-- Each spelling of a distributor, and the one that most stations use.
WITH spellings AS (
    SELECT distribuidora, count(DISTINCT cnpj) AS stations,
        trim(regexp_replace(upper(strip_accents(distribuidora)), '[ \t\n\r\xA0]+', ' ', 'g'), ' ') AS folded
    FROM station_products
    WHERE distribuidora IS NOT NULL
    GROUP BY distribuidora
)
SELECT *,
    first(distribuidora) OVER (PARTITION BY folded ORDER BY stations DESC, distribuidora) AS canonical,
    count(*) OVER (PARTITION BY folded) AS variants
FROM spellings
