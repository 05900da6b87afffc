SELECT entry_id, run_name, locationid, locationname, easting, northing, ape, least(1, ape / 15) AS severity,
       centroid_easting, centroid_northing
FROM $usable_valuations
JOIN $listings_in_first_zone USING (row_id)
JOIN $zone_surfaces USING (locationid)
JOIN $projected_points ON x = longitude AND y = latitude
WHERE contains(locationname, 'Mirador')
