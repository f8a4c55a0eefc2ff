-- The dates, accuracy and download time of every record.
-- uses: cleaned_records
SELECT record.record_id, data_publicacao, data_vinculacao, data_obtencao_anp,
    estimativa_acuracia_metros, ingestion_at
FROM cleaned_records
