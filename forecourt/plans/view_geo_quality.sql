-- The map coverage that the dashboard of one state shows.
-- uses: silver_rows=stored_silver, geo_quality
SELECT * FROM geo_quality WHERE uf = 'AL'
