SELECT row_id, easting, northing
FROM listings LEFT JOIN $projected_points ON x = longitude AND y = latitude AND x BETWEEN -6 AND 0 AND y BETWEEN 0
    AND 84
