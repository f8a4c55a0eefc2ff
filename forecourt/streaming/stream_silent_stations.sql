-- The stations last seen at least 14 days before the latest download.
-- uses: cleaned_records
SELECT cnpj, uf, data_obtencao_anp AS last_seen, (today - data_obtencao_anp)::INTEGER AS days_silent
FROM (SELECT *, max(record.ingestion_date) OVER () AS today FROM cleaned_records)
WHERE cnpj IS NOT NULL AND data_obtencao_anp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY data_obtencao_anp DESC, record.record_id DESC) = 1
    AND days_silent >= 14
