SELECT code, floor(200 * lng)::BIGINT AS cell_x, floor(200 * lat)::BIGINT AS cell_y, count(*) AS n_points,
       count(*) / sum(count(*)) OVER (PARTITION BY code) AS code_share
FROM map_points WHERE code IS NOT NULL AND lng IS NOT NULL AND lat IS NOT NULL GROUP BY code, cell_x, cell_y
