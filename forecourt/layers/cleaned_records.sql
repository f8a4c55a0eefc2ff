-- The station columns of silver for each record, beside the `record` itself.
-- uses: source_records
WITH typed AS (
    SELECT record, record.*,
        [
            try_strptime(regexp_extract(text, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE
            FOR text IN [datapublicacao, datavinculacao, dataobtencao]
        ] AS dates,
        [
            [
                if(starts_with(text, '-'), -1, 1) * (parts[1] + parts[2] / 60 + parts[3] / 3600)
                FOR parts IN [[
                    try_cast(regexp_extract(part, '^\s*\+?((\d+\.?\d*|\.\d+)([eE]\+?\d+)?)\s*$', 1) AS DOUBLE)
                    FOR part IN split(translate(text, ',-', '.'), ':')
                ]]
            ][1]
            FOR text IN [latitude_anp4c, longitude_anp4c]
        ] AS degrees,
        try_cast(regexp_extract(estimativaacuracia, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1) AS DOUBLE) AS accuracy,
        regexp_extract(ingestion_timestamp, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$') AS instant
    FROM source_records AS record
)
SELECT record, codigosimp AS codigo_simp, autorizacao AS autorizacao_anp, dates[1] AS data_publicacao,
    upper(trim(razaosocial, ' ')) AS razao_social, cnpj, upper(trim(endereco, ' ')) AS endereco,
    upper(trim(complemento, ' ')) AS complemento, upper(trim(bairro, ' ')) AS bairro, cep,
    upper(trim(uf, ' ')) AS uf, upper(trim(municipio, ' ')) AS municipio,
    upper(trim(distribuidora, ' ')) AS distribuidora, dates[2] AS data_vinculacao,
    upper(trim(classe, ' ')) AS classe_posto, degrees[1] AS latitude, degrees[2] AS longitude,
    latitude_anp4c AS latitude_anp4c_original, longitude_anp4c AS longitude_anp4c_original,
    upper(trim(validacao, ' ')) AS status_validacao_geo,
    try_cast(trunc(accuracy) AS INTEGER) AS estimativa_acuracia_metros, srid,
    src AS sistema_referencia_geo, dates[3] AS data_obtencao_anp,
    upper(trim(origeminformacao, ' ')) AS origem_informacao,
    situacaoconstatada AS codigo_situacao_constatada, observacao, statussigaf AS status_sigaf,
    timezone('UTC', try_cast(instant AS TIMESTAMP)) AS ingestion_at
FROM typed
