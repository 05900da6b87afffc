-- The placed listings with their zone's train means, and the last preparation stage that each train row passes.
WITH marked AS (
    SELECT *, CASE WHEN row_id % 5 = 0 THEN 0
                   WHEN row_id < max(row_id) OVER (PARTITION BY assetid, row_id % 5 = 0) THEN 2
                   WHEN floorclean IS NULL OR flatlocationid IS NULL OR cadastralqualityid IS NULL THEN 3
                   WHEN builttypeid_1 IS DISTINCT FROM 0 THEN 4
                   ELSE 5 END AS passed
    FROM $placed_listings
), judged AS (
    SELECT *, avg(price) FILTER (passed >= 4) OVER by_name AS zone_mean_price,
           avg(unitprice) FILTER (passed >= 4) OVER by_name AS zone_mean_unitprice,
           max(passed) OVER by_name >= 4 AS zone_is_known,
           bathnumber > quantile_cont(bathnumber, 0.995::DOUBLE) FILTER (passed = 5) OVER ()
           OR roomnumber > quantile_cont(roomnumber, 0.995::DOUBLE) FILTER (passed = 5) OVER ()
           OR constructedarea > quantile_cont(constructedarea, 0.995::DOUBLE) FILTER (passed = 5) OVER ()
           OR distance_to_avenue > quantile_cont(distance_to_avenue, 0.995::DOUBLE) FILTER (passed = 5) OVER ()
               AS is_extreme
    FROM marked WINDOW by_name AS (PARTITION BY locationname)
)
SELECT row_id, price, unitprice, logprice, locationid, locationname, constructedarea, roomnumber, bathnumber,
       hasterrace,
       haslift, hasairconditioning, amenityid, hasparkingspace, parkingspaceprice, COLUMNS('orientation'), hasboxroom,
       haswardrobe, hasswimmingpool, hasdoorman, hasgarden, isduplex, isstudio, isintopfloor, floorclean,
       cadmaxbuildingfloor, caddwellingcount, cadastralqualityid, builttypeid_3, COLUMNS('^distance_to'), longitude,
       latitude, cusec, zone_mean_price, zone_mean_unitprice, interior, age, zone_is_known,
       if(passed = 5 AND is_extreme IS NOT TRUE, 6, passed) AS last_stage
FROM judged
