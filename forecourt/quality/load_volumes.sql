-- Each state's stations in each planned round, against its nearby rounds of the same kind.
WITH counts AS (
    SELECT data_obtencao_anp, uf, round_kind, count(DISTINCT cnpj) AS stations
    FROM (SELECT *, unnest((SELECT list(uf) FROM state_bounds)) AS uf FROM weekly_rounds)
    LEFT JOIN weekly_products USING (data_obtencao_anp, uf)
    GROUP BY ALL
)
SELECT *,
    quantile_cont(stations, 0.75) OVER (
        PARTITION BY uf, round_kind ORDER BY data_obtencao_anp ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
    ) AS expected,
    CASE
        WHEN sum(stations) OVER (PARTITION BY data_obtencao_anp) = 0 AND expected > 0 THEN 'lost'
        WHEN expected - stations <= 0.02 * expected + sqrt(expected) THEN 'usual'
        WHEN stations <= 0.05 * expected THEN 'lost'
        ELSE 'partial'
    END AS verdict
FROM counts
