-- Each listing once per zone that covers it.
SELECT l.*, z.locationid, z.locationname, z.zonelevelid, c.is_interior
FROM listings l
JOIN (SELECT * FROM $covered_points WHERE layer = 'zones') c ON c.x = l.longitude AND c.y = l.latitude
JOIN zones z ON z.locationid = c.shape_id
