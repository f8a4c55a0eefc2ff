-- Totals per snapshot date over the best copies of all records.
-- uses: silver_rows=dedup_snapshots, snapshot_trend
SELECT * FROM snapshot_trend
