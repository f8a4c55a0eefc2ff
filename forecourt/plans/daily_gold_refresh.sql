-- The rows of the five views of one state.
-- uses: silver_to_gold
SELECT view_name, silver_to_gold.* EXCLUDE (table_name)
FROM silver_to_gold JOIN (VALUES
    ('tb_gold_posto', 'vw_looker_postos_al'),
    ('tb_gold_capacidade_produto', 'vw_looker_capacidade_al'),
    ('tb_gold_distribuidora', 'vw_looker_distribuidoras_al'),
    ('tb_gold_geo_qualidade', 'vw_looker_geo_qualidade_al'),
    ('tb_gold_temporal', 'vw_looker_temporal_al')
) AS views (table_name, view_name) USING (table_name)
WHERE uf = 'AL' OR table_name = 'tb_gold_temporal'
