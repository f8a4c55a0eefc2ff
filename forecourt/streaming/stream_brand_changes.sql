-- The dates on which a station's distributor differs from that on its previous date.
-- uses: cleaned_records
SELECT cnpj, data_obtencao_anp AS change_date, lag(data_obtencao_anp) OVER dates AS previous_date,
    lag(distribuidora) OVER dates AS from_brand, distribuidora AS to_brand
FROM (
    SELECT cnpj, data_obtencao_anp, arg_max(distribuidora, record.record_id) AS distribuidora
    FROM cleaned_records
    WHERE cnpj IS NOT NULL AND data_obtencao_anp IS NOT NULL AND distribuidora <> ''
    GROUP BY cnpj, data_obtencao_anp
)
WINDOW dates AS (PARTITION BY cnpj ORDER BY data_obtencao_anp)
QUALIFY from_brand <> to_brand
