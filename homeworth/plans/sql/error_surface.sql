SELECT run_name, floor(200 * longitude)::BIGINT AS cell_x, floor(200 * latitude)::BIGINT AS cell_y, count(*) AS n,
       avg(ape) AS mape, count(*) FILTER (ape < 25) AS n_0_25, count(*) FILTER (ape >= 25 AND ape < 50) AS n_25_50,
       count(*) FILTER (ape >= 50 AND ape < 75) AS n_50_75, count(*) FILTER (ape >= 75 AND ape < 100) AS n_75_100,
       count(*) FILTER (ape >= 100) AS n_100_up
FROM $usable_valuations JOIN listings USING (row_id) WHERE longitude IS NOT NULL AND latitude > 40 GROUP BY ALL
