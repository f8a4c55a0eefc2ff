-- The distributor rows that the dashboard of one state shows.
-- uses: silver_rows=stored_silver, distributor_footprint
SELECT * FROM distributor_footprint WHERE uf = 'AL'
