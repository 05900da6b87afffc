WITH rule AS (
    SELECT median(bathnumber / constructedarea) AS ratio FROM listings WHERE bathnumber > 0 AND constructedarea > 0
), estimates AS (
    SELECT row_id, constructedarea, bathnumber AS stated, ratio * constructedarea AS estimate FROM listings, rule
)
SELECT row_id, constructedarea,
       if(stated = 0, round_even(if(estimate < 1, 1, estimate), 0), stated)::INT AS bathnumber,
       stated IS NOT DISTINCT FROM 0 AS is_estimated
FROM estimates
