WITH checks AS (
    SELECT row_id, assetid,
           hasparkingspace = 0 AND parkingspaceprice > 1 AS parking_price_without_parking,
           caddwellingcount = 1 AND floorclean IS NOT NULL AS floor_in_single_dwelling,
           coalesce(builttypeid_1 + builttypeid_2 + builttypeid_3 <> 1, true) AS condition_not_single,
           coalesce(latitude <= 40, true) AS stray_latitude,
           bathnumber = 0 AS no_bathroom,
           isstudio = 1 AND roomnumber > 0 AS studio_with_rooms,
           constructionyear > 2018 OR cadconstructionyear > 2018 AS built_in_future
    FROM listings
)
SELECT rule_name, count(*) FILTER (broken) AS n_rows, count(DISTINCT assetid) FILTER (broken) AS n_adverts,
       min(row_id) FILTER (broken) AS first_row_id
FROM checks UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE (row_id, assetid))))
GROUP BY rule_name
