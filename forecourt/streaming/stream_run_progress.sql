-- Each run's answers in its first five minutes.
SELECT runs.run_id, runs.uf, count(DISTINCT response_id) AS answers,
    count(DISTINCT page_no) FILTER (pages.http_status = 200) AS pages_ok, max(fetched_at) AS last_answer_at
FROM api_probes AS runs
LEFT JOIN api_pages AS pages
    ON pages.run_id = runs.run_id AND fetched_at BETWEEN started_at AND started_at + INTERVAL 5 MINUTE
GROUP BY ALL
