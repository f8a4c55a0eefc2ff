-- A verdict on every spelling of a tax id.
WITH ids AS (
    SELECT cnpj, count(DISTINCT record_id) AS records, regexp_replace(cnpj, '\D', '', 'g') AS digits
    FROM station_records
    WHERE cnpj IS NOT NULL
    GROUP BY cnpj
)
SELECT *,
    CASE
        WHEN length(digits) <> 14 THEN 'bad_length'
        WHEN digits[13:] <> array_to_string([
            list_sum([digits[i]::INTEGER * weights[i] FOR i IN range(1, len(weights) + 1)]) * 10 % 11 % 10
            FOR weights IN [[5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]]
        ], '') THEN 'bad_check_digit'
        WHEN digits <> cnpj THEN 'reformatted'
        ELSE 'valid'
    END AS verdict
FROM ids
