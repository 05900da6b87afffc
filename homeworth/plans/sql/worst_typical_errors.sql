WITH rest AS (
    SELECT *, e / nullif(stddev_pop(e) OVER run, 0) AS scaled_residual,
           row_number() OVER (run ORDER BY abs(e) DESC, entry_id) AS position
    FROM $usable_valuations WINDOW run AS (PARTITION BY run_name)
    QUALIFY position > 250 AND min(e) OVER run < max(e) OVER run
), fenced AS (
    SELECT *, quantile_cont(scaled_residual, 0.25) OVER run AS q1, quantile_cont(scaled_residual, 0.75) OVER run AS q3
    FROM rest WINDOW run AS (PARTITION BY run_name)
)
SELECT run_name, row_number() OVER (PARTITION BY run_name ORDER BY position)::INT AS place, entry_id, row_id,
       predicted, scaled_residual
FROM fenced WHERE scaled_residual BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) QUALIFY place <= 5
