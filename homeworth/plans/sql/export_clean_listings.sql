WITH adverts AS (SELECT * FROM listings QUALIFY row_id = max(row_id) OVER (PARTITION BY assetid)),
names AS (SELECT row_id, arg_min(locationname, locationid) AS locationname FROM $listings_in_zones WHERE is_interior
    GROUP BY ALL)
SELECT row_id, price, unitprice, constructedarea, roomnumber, bathnumber, hasterrace, haslift, hasairconditioning,
       amenityid,
       hasparkingspace, if(hasparkingspace = 0, 1, parkingspaceprice) AS parkingspaceprice, COLUMNS('orientation'),
       hasboxroom, haswardrobe, hasswimmingpool, hasdoorman, hasgarden, isduplex, isstudio, isintopfloor, floorclean,
       cadmaxbuildingfloor, caddwellingcount, cadastralqualityid, builttypeid_3, COLUMNS('^distance_to'), longitude,
       latitude,
       locationname, (flatlocationid = 1)::INT AS interior, 2018 - cadconstructionyear AS age
FROM adverts LEFT JOIN names USING (row_id)
WHERE floorclean IS NOT NULL AND flatlocationid IS NOT NULL AND cadastralqualityid IS NOT NULL AND builttypeid_1 = 0
