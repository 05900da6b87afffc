SELECT locationid, locationname, count(*) AS n_listings, count(unitprice) AS n_unitprice,
       median(price) AS price_median, avg(price) AS price_mean, stddev_samp(price) AS price_std,
       median(unitprice) AS unitprice_median, avg(unitprice) AS unitprice_mean, stddev_samp(unitprice) AS unitprice_std,
       row_number() OVER (ORDER BY avg(price) DESC NULLS LAST, locationid) AS price_rank
FROM $listings_in_zones GROUP BY locationid, locationname
