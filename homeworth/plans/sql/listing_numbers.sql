-- Every numeric cell of the listings, nulls included.
SELECT * FROM (
    SELECT row_id, COLUMNS(* EXCLUDE (row_id, assetid, adtypologyid, adoperationid, cityname, adtypology,
           adoperation))::DOUBLE
    FROM listings
) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
