-- For each gap, the absent stations' rows from their latest earlier round of the same kind.
-- uses: load_volumes
WITH seen AS (
    SELECT DISTINCT cnpj, data_obtencao_anp AS seen_on, round_kind
    FROM weekly_products JOIN weekly_rounds USING (data_obtencao_anp)
), sources AS (
    SELECT cnpj, uf, data_obtencao_anp AS gap_date, max(seen_on) AS data_obtencao_anp
    FROM load_volumes JOIN seen USING (round_kind)
    WHERE verdict IN ('lost', 'partial') AND seen_on <= load_volumes.data_obtencao_anp
    GROUP BY ALL
)
SELECT cnpj, produto_nome, gap_date AS data_obtencao_anp, sources.data_obtencao_anp AS carried_from,
    uf, municipio, distribuidora, tancagem_volume, quantidade_bicos
FROM sources JOIN weekly_products USING (cnpj, uf, data_obtencao_anp)
WHERE gap_date - sources.data_obtencao_anp BETWEEN 1 AND 21
