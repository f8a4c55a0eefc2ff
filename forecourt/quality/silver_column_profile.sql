-- Nulls, distinct values and text lengths per date and column.
SELECT data_obtencao_anp, column_name, count(*) AS row_count, count(*) - count(cell.text) AS null_count,
    count(DISTINCT cell.text) AS distinct_count,
    if(bool_or(cell.is_text), count(*) FILTER (cell.text = ''), NULL) AS empty_count,
    (max(length(cell.text)) FILTER (cell.is_text))::INTEGER AS max_length
FROM (
    UNPIVOT (
        SELECT data_obtencao_anp, {
            text: COLUMNS(* EXCLUDE data_obtencao_anp)::VARCHAR,
            is_text: typeof(COLUMNS(* EXCLUDE data_obtencao_anp)) = 'VARCHAR'
        }
        FROM station_products
    )
    ON COLUMNS(* EXCLUDE data_obtencao_anp) INTO NAME column_name VALUE cell
)
GROUP BY ALL
