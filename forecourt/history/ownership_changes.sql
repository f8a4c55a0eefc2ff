-- Each operator of a site but the first, with the one before it.
SELECT codigo_simp, cnpj, lag(cnpj) OVER site AS previous_cnpj, min(data_obtencao_anp) AS first_seen,
    lag(max(data_obtencao_anp)) OVER site AS previous_last_seen,
    (first_seen - previous_last_seen)::INTEGER AS gap_days,
    regexp_replace(cnpj, '\D', '', 'g')[:8] = regexp_replace(previous_cnpj, '\D', '', 'g')[:8] AS same_company
FROM station_products
WHERE data_obtencao_anp IS NOT NULL AND codigo_simp <> '' AND cnpj <> ''
GROUP BY codigo_simp, cnpj
WINDOW site AS (PARTITION BY codigo_simp ORDER BY min(data_obtencao_anp), cnpj)
QUALIFY previous_cnpj IS NOT NULL
