-- What the first request for each planned page gave.
-- uses: page_manifest, answers
SELECT run_id, page_no, count(attempt) AS attempts,
    coalesce(max(outcome) FILTER (attempt = 1), 'missing') AS outcome,
    max(http_status) FILTER (attempt = 1) AS http_status,
    coalesce(max(len(records)) FILTER (attempt = 1), 0)::INTEGER AS record_count,
    coalesce(min(attempt) FILTER (outcome = 'ok') > 1, false) AS recovered
FROM page_manifest LEFT JOIN answers USING (run_id, page_no)
GROUP BY run_id, page_no
