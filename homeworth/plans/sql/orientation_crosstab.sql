SELECT hasnorthorientation + hassouthorientation + haseastorientation + haswestorientation AS orientation_total,
       count(*) FILTER (flatlocationid = 1) AS n_interior, count(*) - n_interior AS n_other
FROM listings WHERE orientation_total IS NOT NULL GROUP BY orientation_total
