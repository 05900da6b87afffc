WITH sums AS (
    SELECT builttypeid_1 + builttypeid_2 + builttypeid_3 AS condition,
           hasnorthorientation + hassouthorientation + haseastorientation + haswestorientation AS orientation
    FROM listings
)
SELECT flag_group, flag_sum, count(*) AS n_rows FROM sums UNPIVOT (flag_sum FOR flag_group IN (condition, orientation))
GROUP BY ALL
