-- Each station as last seen.
-- uses: sightings
SELECT * FROM sightings QUALIFY seen_on = max(seen_on) OVER (PARTITION BY cnpj)
