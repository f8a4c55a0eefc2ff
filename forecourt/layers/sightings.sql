-- The leading row of each tax id and snapshot date, with totals over that date's rows.
-- uses: geo_enrich
SELECT * RENAME (latitude_mapa AS latitude, longitude_mapa AS longitude),
    data_obtencao_anp AS seen_on,
    date_trunc('month', data_obtencao_anp)::DATE AS month_start,
    coalesce(
        abs(latitude_mapa) <= 90 AND abs(longitude_mapa) <= 180
            AND NOT (latitude_mapa = 0 AND longitude_mapa = 0),
        false
    ) AS located,
    nullif(nullif(distribuidora, ''), 'BANDEIRA BRANCA') AS brand,
    sum(tancagem_volume) OVER sighting AS capacity,
    (sum(quantidade_bicos) OVER sighting)::BIGINT AS nozzles,
    list(produto_nome) OVER sighting AS fuels
FROM geo_enrich
WHERE cnpj IS NOT NULL AND data_obtencao_anp IS NOT NULL
WINDOW sighting AS (PARTITION BY cnpj, data_obtencao_anp)
QUALIFY row_number() OVER (sighting ORDER BY produto_nome IS NULL, coalesce(produto_nome, '')) = 1
