-- Landed against announced records per run.
-- uses: planned_runs, landed_lines
SELECT run_id, uf, announced, count(DISTINCT page_no) AS pages_landed, count(raw_line) AS records,
    count(DISTINCT raw_line ->> 'cnpj') AS stations,
    coalesce(['short', 'complete', 'over'][sign(records - announced) + 2], 'unknown') AS verdict
FROM planned_runs LEFT JOIN landed_lines USING (run_id)
GROUP BY run_id, uf, announced
