-- The records of each planned page's first answer that has any.
-- uses: answer_records, page_manifest
SELECT run_id, page_no, position, response_id, attempt, cnpj
FROM answer_records SEMI JOIN page_manifest USING (run_id, page_no)
QUALIFY attempt = min(attempt) OVER (PARTITION BY run_id, page_no)
