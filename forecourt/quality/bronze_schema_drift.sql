-- The JSON types of every field per day.
-- uses: parsed_lines
WITH objects AS (
    SELECT ingestion_date, '' AS prefix, raw_line::JSON AS doc FROM parsed_lines WHERE line_status = 'ok'
    UNION ALL
    SELECT ingestion_date, 'produtos.', unnest(json_extract(raw_line, '$.produtos[*]'))
    FROM parsed_lines
    WHERE line_status = 'ok'
), members AS (
    SELECT *, unnest(json_keys(doc)) AS name, unnest(json_type(doc, '$.*')) AS kind FROM objects
)
SELECT ingestion_date, prefix || name AS field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS occurrences,
    field IN (
        'codigoSIMP', 'autorizacao', 'dataPublicacao', 'razaoSocial', 'cnpj', 'endereco',
        'complemento', 'bairro', 'cep', 'uf', 'municipio', 'distribuidora', 'dataVinculacao',
        'classe', 'produtos', 'latitude', 'longitude', 'latitude_ANP4C', 'longitude_ANP4C',
        'validacao', 'estimativaAcuracia', 'srid', 'src', 'dataObtencao', 'origemInformacao',
        'situacaoConstatada', 'observacao', 'statusSIGAF', 'ingestion_timestamp',
        'produtos.produto', 'produtos.tancagem', 'produtos.unidMedidaTancagem', 'produtos.qtdeBicos'
    ) AS declared,
    min(ingestion_date) OVER (PARTITION BY field, json_type) AS first_seen
FROM members
GROUP BY 1, 2, 3
