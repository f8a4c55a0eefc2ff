-- The age of delivered snapshots per download day and state.
-- uses: cleaned_records
SELECT ingestion_date, uf, count(*) AS records, count(*) - count(days) AS undated,
    count(*) FILTER (days > 7) AS late, avg(days) AS mean_lag_days, max(days)::INTEGER AS max_lag_days
FROM (SELECT record.ingestion_date, uf, record.ingestion_date - data_obtencao_anp AS days FROM cleaned_records)
GROUP BY ALL
