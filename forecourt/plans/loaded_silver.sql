-- New silver rows as they come back from partition folders, where an empty state is null.
-- uses: dedup_snapshots
SELECT * REPLACE (nullif(uf, '') AS uf) FROM dedup_snapshots
