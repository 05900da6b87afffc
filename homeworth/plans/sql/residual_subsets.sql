-- Each usable entry in the subset 'all', and again in 'trimmed' unless it is among the largest undervaluations.
SELECT * FROM (
    SELECT *, unnest(['all', 'trimmed']) AS subset_name FROM (
        SELECT *, quantile_cont(e, 0.975::DOUBLE) OVER run AS cutoff, avg(actual) OVER run AS run_mean_actual
        FROM $usable_valuations WINDOW run AS (PARTITION BY run_name)
    )
) WHERE subset_name = 'all' OR e <= cutoff
