-- Each listing with the smallest zone that covers it.
SELECT * FROM $listings_in_zones QUALIFY locationid = min(locationid) OVER (PARTITION BY row_id)
