-- The lines that the bronze statements read, unless a statement binds others.
SELECT * FROM bronze_lines
