SELECT run_name, subset_name, count(*) AS n, max(cutoff) AS cutoff, avg(e) AS me, avg(abs(e)) AS mae, avg(ape) AS mape,
       if(subset_name = 'all', avg(100 * e / actual), 100 * avg(e) / max(run_mean_actual)) AS mpe
FROM $residual_subsets GROUP BY run_name, subset_name
