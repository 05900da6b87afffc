-- Each listing once per census section that covers it.
SELECT l.*, s.cusec
FROM listings l
JOIN (SELECT * FROM $covered_points WHERE layer = 'census_sections') c ON c.x = l.longitude AND c.y = l.latitude
JOIN census_sections s ON s.cusec::VARCHAR = c.shape_id
