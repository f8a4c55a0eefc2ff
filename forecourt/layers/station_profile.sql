-- One summary per tax id over all dates.
-- uses: geo_enrich
SELECT cnpj, max(razao_social) AS razao_social, max(uf) AS uf, max(municipio) AS municipio,
    max(bairro) AS bairro, max(latitude_mapa) AS latitude_mapa, max(longitude_mapa) AS longitude_mapa,
    max(classe_posto) AS classe_posto, max(distribuidora) AS distribuidora_principal,
    sum(tancagem_volume) AS tancagem_total_posto,
    sum(quantidade_bicos)::BIGINT AS quantidade_bicos_total,
    coalesce(string_agg(DISTINCT produto_nome, ', ' ORDER BY produto_nome), '') AS produtos_disponiveis,
    max(data_obtencao_anp) AS ultima_atualizacao
FROM geo_enrich
GROUP BY cnpj
