-- Silver rows with their position in decimal degrees.
-- uses: silver_rows
SELECT * EXCLUDE (degrees), degrees[1] AS latitude_mapa, degrees[2] AS longitude_mapa
FROM (
    SELECT *, [
        [
            if(starts_with(text, '-'), -1, 1) * (parts[1] + parts[2] / 60 + parts[3] / 3600)
            FOR parts IN [[
                try_cast(regexp_extract(part, '^\s*\+?((\d+\.?\d*|\.\d+)([eE]\+?\d+)?)\s*$', 1) AS DOUBLE)
                FOR part IN split(translate(text, ',-', '.'), ':')
            ]]
        ][1]
        FOR text IN [latitude_anp4c_original, longitude_anp4c_original]
    ] AS degrees
    FROM silver_rows
)
