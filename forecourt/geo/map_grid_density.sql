-- Stations per map cell at three zoom levels.
-- uses: latest_sightings
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INTEGER AS cell_lat,
    floor(longitude * cells_per_degree)::INTEGER AS cell_lon, count(*) AS stations,
    count(DISTINCT distribuidora) AS brands, sum(capacity) AS capacity
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM latest_sightings WHERE located)
GROUP BY ALL
