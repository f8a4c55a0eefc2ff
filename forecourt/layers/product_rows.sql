-- One cleaned row per product entry: its record, its position and the silver columns in order.
-- uses: cleaned_records
SELECT record, position, codigo_simp, autorizacao_anp, data_publicacao, razao_social, cnpj, endereco,
    complemento, bairro, cep, uf, municipio, distribuidora, data_vinculacao, classe_posto,
    upper(trim(item.produto, ' ')) AS produto_nome, item.tancagem AS tancagem_volume,
    upper(trim(item.unidmedidatancagem, ' ')) AS unidade_medida_tancagem,
    item.qtdebicos AS quantidade_bicos, latitude, longitude, latitude_anp4c_original,
    longitude_anp4c_original, status_validacao_geo, estimativa_acuracia_metros, srid,
    sistema_referencia_geo, data_obtencao_anp, origem_informacao, codigo_situacao_constatada,
    observacao, status_sigaf, ingestion_at
FROM (
    SELECT *, unnest(record.produtos) AS item, (generate_subscripts(record.produtos, 1) - 1)::INTEGER AS position
    FROM cleaned_records
)
