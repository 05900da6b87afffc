WITH kept AS (
    SELECT * EXCLUDE (zone_is_known, last_stage),
           constructedarea * median(CASE WHEN bathnumber > 0 AND constructedarea > 0
               THEN bathnumber / constructedarea END) OVER () AS baths
    FROM $staged_listings WHERE last_stage = 6
)
SELECT * EXCLUDE (baths) REPLACE (if(bathnumber = 0, round_even(if(baths < 1, 1, baths), 0), bathnumber)::INT
       AS bathnumber)
FROM kept
