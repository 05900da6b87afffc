-- Every value of the main variables with its bin out of 30.
WITH variables AS (
    SELECT row_id, price, unitprice, constructedarea, roomnumber, bathnumber, amenityid, parkingspaceprice, floorclean,
           cadmaxbuildingfloor, caddwellingcount, cadastralqualityid, COLUMNS('^distance_to'),
           2018 - cadconstructionyear AS age
    FROM listings
), ranged AS (
    SELECT *, min(x) OVER (PARTITION BY column_name) AS a, max(x) OVER (PARTITION BY column_name) - a AS r
    FROM variables UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT *, if(r = 0, 0, least(floor(30 * (x - a) / r), 29))::INT AS bin_no FROM ranged
