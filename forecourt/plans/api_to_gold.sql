-- The station profiles of the records that the downloads land.
-- uses: raw_lines=landed_lines, source_records=parsed_lines, silver_rows=loaded_silver, station_profile
SELECT * FROM station_profile
