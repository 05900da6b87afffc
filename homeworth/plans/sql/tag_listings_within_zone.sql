SELECT l.row_id, l.assetid, locationid, locationname, zonelevelid
FROM listings l LEFT JOIN $listings_in_zones z ON z.row_id = l.row_id AND z.is_interior
