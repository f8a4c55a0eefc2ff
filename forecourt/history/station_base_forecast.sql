-- The trend line of each state and fuel, three months on.
WITH points AS (
    SELECT uf, produto_nome, date_trunc('month', data_obtencao_anp)::DATE AS first_day,
        12 * year(first_day) + month(first_day) AS x, count(DISTINCT cnpj) AS y
    FROM station_products
    WHERE cnpj IS NOT NULL AND data_obtencao_anp IS NOT NULL
    GROUP BY 1, 2, 3
), fitted AS (
    SELECT uf, produto_nome, max(first_day) AS last_month, max(x) AS last_x, count(*)::INTEGER AS points,
        regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY ALL
)
SELECT uf, produto_nome, (last_month + to_months(step))::DATE AS month_start, points,
    greatest(intercept + slope * (last_x + step), 1) AS forecast
FROM (SELECT *, unnest([1, 2, 3]) AS step FROM fitted WHERE points >= 3)
