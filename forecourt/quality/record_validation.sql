-- Each rule that each record breaks.
-- uses: cleaned_records
SELECT *
FROM (
    SELECT record.record_id, unnest([
        if(regexp_full_match(cnpj, '\d{14}'), NULL, 'cnpj_malformed'),
        if(regexp_full_match(cep, '\d{8}'), NULL, 'cep_malformed'),
        if(uf IN (SELECT uf FROM state_bounds), NULL, 'uf_unknown'),
        if(data_obtencao_anp IS NULL, 'snapshot_unreadable', NULL),
        if(latitude IS NULL OR longitude IS NULL, 'position_unreadable', NULL),
        if(len(record.produtos) > 0, NULL, 'no_products'),
        if(list_bool_or([item.tancagem <= 0 FOR item IN record.produtos]), 'capacity_not_positive', NULL)
    ]) AS rule_name, record.ingestion_date
    FROM cleaned_records
)
WHERE rule_name IS NOT NULL
