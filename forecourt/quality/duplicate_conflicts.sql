-- The silver keys with several candidates.
-- uses: flatten_rename
SELECT cnpj, produto_nome, data_obtencao_anp, count(*) AS candidates,
    count(DISTINCT record_id) AS records, min(tancagem_volume) AS min_volume,
    max(tancagem_volume) AS max_volume, sum(tancagem_volume) AS sum_volume,
    count(DISTINCT (tancagem_volume, quantidade_bicos)) > 1 AS conflict
FROM flatten_rename
GROUP BY ALL
HAVING candidates > 1
