-- Failed answers per state in 15-minute windows that start every 5 minutes.
-- uses: answers
SELECT to_timestamp((floor(epoch(fetched_at) / 300) - back) * 300) AS window_start, uf,
    count(*) AS answers, count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status <> 200) AS http_errors,
    count(*) FILTER (http_status = 200 AND len(elements) = 0) AS empty_answers,
    (timeouts + http_errors + empty_answers) / count(*) AS failure_rate
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM answers)
GROUP BY 1, 2
