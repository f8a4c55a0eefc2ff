-- The station profiles that the dashboard of one state shows.
-- uses: silver_rows=stored_silver, station_profile
SELECT * FROM station_profile WHERE uf = 'AL'
