WITH homes AS (
    SELECT *, CASE WHEN row_id % 5 <> 0 THEN price END AS train_price,
           CASE WHEN row_id % 5 <> 0 THEN unitprice END AS train_unitprice
    FROM $listings_in_first_zone
)
SELECT row_id, if(row_id % 5 = 0, 'test', 'train') AS split, locationname,
       coalesce(avg(train_price) OVER by_name, avg(train_price) OVER ()) AS zone_mean_price,
       coalesce(avg(train_unitprice) OVER by_name, avg(train_unitprice) OVER ()) AS zone_mean_unitprice,
       ln(1 + zone_mean_price) AS log_zone_mean_price
FROM homes WINDOW by_name AS (PARTITION BY locationname)
