WITH ranged AS (
    SELECT *, min(predicted) OVER run AS a, max(predicted) OVER run AS b,
           CASE WHEN min(e) OVER run < max(e) OVER run THEN stddev_pop(e) OVER run END AS deviation
    FROM $usable_valuations WINDOW run AS (PARTITION BY run_name)
)
SELECT entry_id, run_name, e / deviation AS scaled_residual,
       if(a = b, 0, least(greatest(ceil(6 * (predicted - a) / (b - a)) - 1, 0), 5))::INT AS fitted_bin,
       ln(1 + ape) AS log_ape
FROM ranged
