-- The bronze lines that one request for each planned page gives.
-- uses: answer_records, planned_runs
SELECT ingestion_date, run_id, page_no, fetched_at,
    json_merge_patch(record, json_object(
        'ingestion_timestamp', strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f'),
        'source_page', page_no
    ))::VARCHAR AS raw_line
FROM answer_records JOIN planned_runs USING (run_id)
WHERE attempt = 1 AND page_no BETWEEN 1 AND pages
