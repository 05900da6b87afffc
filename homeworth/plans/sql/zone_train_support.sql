-- Per run and zone name: the listings there that the run has no entry for.
SELECT r.run_name, locationname, count(*) FILTER (v.row_id IS NULL) AS n_train
FROM (SELECT row_id, locationname, unnest((SELECT list(DISTINCT run_name) FROM valuations)) AS run_name
    FROM $listings_in_first_zone) r
LEFT JOIN valuations v ON v.run_name = r.run_name AND v.row_id = r.row_id
GROUP BY ALL
