-- The best copies among all bronze lines.
-- uses: source_records=parsed_lines, silver_backfill
SELECT * FROM silver_backfill
