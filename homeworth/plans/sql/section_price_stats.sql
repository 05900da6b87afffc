SELECT cusec, count(*) AS n_listings, count(unitprice) AS n_unitprice, median(price) AS price_median,
       avg(price) AS price_mean, median(unitprice) AS unitprice_median, avg(unitprice) AS unitprice_mean
FROM $listings_in_sections GROUP BY cusec
