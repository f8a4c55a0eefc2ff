-- Every line's status and fields, with its products summed up.
-- uses: parsed_lines
SELECT * EXCLUDE (raw_line, produtos), len(produtos)::INTEGER AS product_count,
    list_sum([item.tancagem FOR item IN produtos]) AS tancagem_sum,
    list_sum([item.qtdebicos FOR item IN produtos])::BIGINT AS bicos_sum
FROM parsed_lines
