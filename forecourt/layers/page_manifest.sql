-- The pages that each run should fetch.
-- uses: planned_runs
SELECT run_id, unnest(range(1, pages + 1))::INTEGER AS page_no, uf, basis FROM planned_runs
