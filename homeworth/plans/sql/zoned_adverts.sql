-- Each advert's last row, with the smallest zone that covers it, if any.
SELECT adverts.*, locationid, locationname
FROM $deduplicate_listings adverts LEFT JOIN $listings_in_first_zone USING (row_id)
