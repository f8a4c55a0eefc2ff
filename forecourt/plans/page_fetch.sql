-- The first answer to each planned page.
-- uses: page_manifest, answers
SELECT run_id, page_no, page_manifest.uf, response_id, fetched_at, http_status,
    coalesce(outcome, 'missing') AS outcome, coalesce(len(records), 0)::INTEGER AS record_count
FROM page_manifest LEFT JOIN (SELECT * FROM answers WHERE attempt = 1) USING (run_id, page_no)
