-- The most used spelling of each city.
WITH spellings AS (
    SELECT uf, municipio, count(DISTINCT cnpj) AS stations,
        trim(regexp_replace(upper(strip_accents(municipio)), '[ \t\n\r\xa0]+', ' ', 'g'), ' ') AS folded
    FROM station_products
    WHERE municipio IS NOT NULL
    GROUP BY uf, municipio
)
SELECT *, first(municipio) OVER (city ORDER BY stations DESC, municipio) AS canonical,
    count(*) OVER city AS variants
FROM spellings
WINDOW city AS (PARTITION BY uf, folded)
