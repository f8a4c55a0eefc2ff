-- What each station's latest snapshot of the past 90 days shows at each month's end.
WITH dated AS (
    SELECT * FROM station_products WHERE cnpj IS NOT NULL AND data_obtencao_anp IS NOT NULL
), contributed AS (
    SELECT *
    FROM (SELECT *, unnest((SELECT list(DISTINCT last_day(data_obtencao_anp)) FROM dated)) AS month_end FROM dated)
    WHERE month_end - data_obtencao_anp BETWEEN 0 AND 90
    QUALIFY data_obtencao_anp = max(data_obtencao_anp) OVER (PARTITION BY cnpj, month_end)
)
SELECT month_end, uf, produto_nome, count(DISTINCT cnpj) AS stations, sum(tancagem_volume) AS capacity,
    sum(quantidade_bicos)::BIGINT AS nozzles
FROM contributed
GROUP BY ALL
