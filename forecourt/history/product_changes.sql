-- The fuels that differ between a station's consecutive snapshots.
WITH tanks AS (
    SELECT cnpj, data_obtencao_anp AS seen_on, produto_nome, tancagem_volume AS volume, quantidade_bicos AS nozzles
    FROM station_products
    WHERE cnpj IS NOT NULL AND data_obtencao_anp IS NOT NULL AND produto_nome IS NOT NULL
), steps AS (
    SELECT cnpj AS station, seen_on AS later, lag(seen_on) OVER (PARTITION BY cnpj ORDER BY seen_on) AS earlier
    FROM tanks
    GROUP BY cnpj, seen_on
    QUALIFY earlier IS NOT NULL
)
SELECT cnpj, later AS data_obtencao_anp, produto_nome, earlier AS previous_date,
    CASE WHEN a.seen_on IS NULL THEN 'added' WHEN b.seen_on IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    a.volume AS old_volume, b.volume AS new_volume, a.nozzles AS old_nozzles, b.nozzles AS new_nozzles
FROM (SELECT * FROM tanks JOIN steps ON cnpj = station AND seen_on = earlier) AS a
FULL JOIN (SELECT * FROM tanks JOIN steps ON cnpj = station AND seen_on = later) AS b
    USING (cnpj, earlier, later, produto_nome)
WHERE change_kind <> 'changed' OR (a.volume, a.nozzles) IS DISTINCT FROM (b.volume, b.nozzles)
