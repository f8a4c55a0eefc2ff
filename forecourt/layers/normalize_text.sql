-- The twelve descriptive texts of every product entry.
-- uses: flatten_rename
SELECT record_id, position, razao_social, endereco, complemento, bairro, uf, municipio, distribuidora,
    classe_posto, produto_nome, unidade_medida_tancagem, status_validacao_geo, origem_informacao
FROM flatten_rename
