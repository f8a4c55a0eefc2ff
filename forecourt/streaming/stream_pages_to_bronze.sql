-- Each distinct delivered record.
-- uses: answer_records
SELECT DISTINCT run_id, page_no, position, cnpj FROM answer_records
