-- Silver after loading one bronze day, except for the time of the run.
-- uses: raw_lines=last_day_lines, source_records=parsed_lines, loaded_silver
SELECT * FROM loaded_silver
