-- The position of every record in decimal degrees.
-- uses: cleaned_records
SELECT record.record_id, latitude, longitude FROM cleaned_records
