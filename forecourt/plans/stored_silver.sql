-- The stored silver rows as they come back from partition folders.
SELECT * REPLACE (nullif(uf, '') AS uf) FROM station_products
