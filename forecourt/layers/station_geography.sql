-- Each station at each position, brand and name that it has had.
-- uses: geo_enrich
SELECT latitude_anp4c_original AS latitude_anp4c, longitude_anp4c_original AS longitude_anp4c,
    uf, municipio, distribuidora, cnpj, razao_social, latitude_mapa, longitude_mapa,
    coalesce(string_agg(DISTINCT produto_nome, ', ' ORDER BY produto_nome), '') AS produtos_disponiveis,
    sum(tancagem_volume) AS tancagem_total_posto, max(data_obtencao_anp) AS ultima_atualizacao
FROM geo_enrich
GROUP BY ALL
