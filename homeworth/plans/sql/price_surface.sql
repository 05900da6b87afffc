SELECT floor(200 * longitude)::BIGINT AS cell_x, floor(200 * latitude)::BIGINT AS cell_y, count(*) AS n_listings,
       avg(price) AS mean_price, avg(unitprice) AS mean_unitprice,
       avg(CASE WHEN price > 0 THEN ln(price) END) AS mean_logprice
FROM listings WHERE longitude IS NOT NULL AND latitude > 40 GROUP BY ALL
