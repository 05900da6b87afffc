-- Every listing position, zone vertex and street point in UTM zone 30N.
WITH points AS (
    SELECT longitude AS x, latitude AS y FROM listings
    UNION SELECT x1, y1 FROM $boundary_edges WHERE layer = 'zones'
    UNION SELECT p[1], p[2] FROM (SELECT unnest(points) AS p FROM $street_lines)
), conformal AS (
    SELECT x, y, 1 / (2 * 298.257222101::DOUBLE - 1) AS n, 2 * sqrt(n) / (1 + n) AS e,
           sinh(asinh(tan(radians(y))) - e * atanh(e * sin(radians(y)))) AS t,
           atan2(t, cos(radians(x + 3))) AS xi, atanh(sin(radians(x + 3)) / sqrt(1 + t * t)) AS eta
    FROM points
), series AS (
    SELECT *, 0.9996 * 6378137 / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64) AS radius,
           [n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
            13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
            61 * n ** 3 / 240 - 103 * n ** 4 / 140,
            49561 * n ** 4 / 161280] AS alpha
    FROM conformal
)
SELECT x, y,
       500000 + radius * (eta + list_sum([alpha[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN [1, 2, 3, 4]]))
           AS easting,
       radius * (xi + list_sum([alpha[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN [1, 2, 3, 4]])) AS northing
FROM series
