SELECT entry_id, run_name, row_id, predicted - actual AS "error", abs(predicted - actual) AS absolute_error,
       CASE WHEN actual > 0 THEN 100 * (predicted - actual) / actual END AS percentage_error,
       abs(percentage_error) AS ape
FROM valuations
