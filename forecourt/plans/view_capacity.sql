-- The capacity rows that the dashboard of one state shows.
-- uses: silver_rows=stored_silver, product_capacity
SELECT * FROM product_capacity WHERE uf = 'AL'
