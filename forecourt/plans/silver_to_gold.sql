-- The keys, stations and capacity of every row of the five dashboard tables.
-- uses: silver_rows=stored_silver, station_profile, product_capacity, distributor_footprint
-- uses: geo_quality, snapshot_trend
SELECT table_name, cnpj, uf, municipio, produto_nome, distribuidora, data_obtencao_anp,
    coalesce(qtd_postos, total_postos) AS stations,
    coalesce(tancagem_total_posto, capacidade_estatica_total, capacidade_total) AS capacity
FROM (
    SELECT 'tb_gold_posto' AS table_name, * FROM station_profile
    UNION ALL BY NAME SELECT 'tb_gold_capacidade_produto' AS table_name, * FROM product_capacity
    UNION ALL BY NAME SELECT 'tb_gold_distribuidora' AS table_name, * FROM distributor_footprint
    UNION ALL BY NAME SELECT 'tb_gold_geo_qualidade' AS table_name, * FROM geo_quality
    UNION ALL BY NAME SELECT 'tb_gold_temporal' AS table_name, * FROM snapshot_trend
)
