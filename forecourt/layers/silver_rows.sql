-- The silver rows that the gold statements read, unless a statement binds others.
SELECT * FROM station_products
