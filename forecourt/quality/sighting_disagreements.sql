-- Per date and trait, the stations whose rows have more than one value for it.
SELECT data_obtencao_anp, count(*) AS stations, column_name,
    count(*) FILTER (versions > 1) AS disagreeing
FROM (
    SELECT data_obtencao_anp, cnpj, column_name, count(DISTINCT [trait]) AS versions
    FROM station_products UNPIVOT INCLUDE NULLS (
        trait FOR column_name IN (
            razao_social, uf, municipio, bairro, classe_posto, distribuidora,
            latitude_anp4c_original, longitude_anp4c_original
        )
    )
    WHERE cnpj IS NOT NULL AND data_obtencao_anp IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
