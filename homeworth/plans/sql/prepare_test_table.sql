SELECT coalesce(COLUMNS(* EXCLUDE (zone_is_known, last_stage)), '0')
FROM $staged_listings
WHERE last_stage = 0 AND zone_is_known AND row_id IN (SELECT row_id FROM listings WHERE builttypeid_1 = 0)
