-- Each line with its status and the declared fields of its record.
-- uses: raw_lines
SELECT * EXCLUDE (doc),
    CASE
        WHEN doc IS NOT NULL THEN 'ok'
        WHEN regexp_full_match(raw_line, '[ \t\r\n]*') THEN 'blank'
        ELSE 'corrupt'
    END AS line_status,
    doc ->> 'codigoSIMP' AS codigosimp, doc ->> 'autorizacao' AS autorizacao,
    doc ->> 'dataPublicacao' AS datapublicacao, doc ->> 'razaoSocial' AS razaosocial,
    doc ->> 'cnpj' AS cnpj, doc ->> 'endereco' AS endereco, doc ->> 'complemento' AS complemento,
    doc ->> 'bairro' AS bairro, doc ->> 'cep' AS cep, doc ->> 'uf' AS uf,
    doc ->> 'municipio' AS municipio, doc ->> 'distribuidora' AS distribuidora,
    doc ->> 'dataVinculacao' AS datavinculacao, doc ->> 'classe' AS classe,
    doc ->> 'latitude' AS latitude, doc ->> 'longitude' AS longitude,
    doc ->> 'latitude_ANP4C' AS latitude_anp4c, doc ->> 'longitude_ANP4C' AS longitude_anp4c,
    doc ->> 'validacao' AS validacao, doc ->> 'estimativaAcuracia' AS estimativaacuracia,
    doc ->> 'srid' AS srid, doc ->> 'src' AS src, doc ->> 'dataObtencao' AS dataobtencao,
    doc ->> 'origemInformacao' AS origeminformacao,
    doc ->> 'situacaoConstatada' AS situacaoconstatada, doc ->> 'observacao' AS observacao,
    doc ->> 'statusSIGAF' AS statussigaf, doc ->> 'ingestion_timestamp' AS ingestion_timestamp,
    CASE json_type(doc, '$.produtos') WHEN 'ARRAY' THEN [
        {
            produto: json_extract_string(item, '$.produto'),
            tancagem: try_cast(json_extract(item, '$.tancagem')::VARCHAR AS DOUBLE),
            unidmedidatancagem: json_extract_string(item, '$.unidMedidaTancagem'),
            qtdebicos: try_cast(regexp_extract(json_extract(item, '$.qtdeBicos'), '^-?\d+$') AS INTEGER)
        }
        FOR item IN json_extract(doc, '$.produtos[*]')
    ] END AS produtos
FROM (
    SELECT *,
        CASE WHEN json_valid(raw_line) THEN CASE json_type(raw_line) WHEN 'OBJECT' THEN raw_line::JSON END END AS doc
    FROM raw_lines
)
