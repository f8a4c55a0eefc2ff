-- The silver columns of every product entry, before duplicates are removed.
-- uses: product_rows
SELECT record.record_id, * EXCLUDE (record) FROM product_rows
