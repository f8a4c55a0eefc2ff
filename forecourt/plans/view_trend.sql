-- The totals per date that the dashboard of every state shows.
-- uses: snapshot_trend
SELECT * FROM snapshot_trend
