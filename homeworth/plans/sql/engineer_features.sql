SELECT * EXCLUDE (flatlocationid, constructionyear, cadconstructionyear, builttypeid_1, builttypeid_2)
         REPLACE (if(hasparkingspace = 0, 1, parkingspaceprice) AS parkingspaceprice),
       if(flatlocationid = 1, 1, 0) AS interior, 2018 - cadconstructionyear AS age,
       CASE WHEN price > 0 THEN ln(price) END AS logprice
FROM listings
WHERE floorclean IS NOT NULL AND flatlocationid IS NOT NULL AND cadastralqualityid IS NOT NULL AND builttypeid_1 = 0
