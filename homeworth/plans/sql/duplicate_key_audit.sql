WITH adverts AS (SELECT count(*) AS copies, count(DISTINCT period_ym) AS periods FROM listings GROUP BY assetid)
SELECT coalesce(sum(copies), 0)::BIGINT AS n_rows, count(*) AS n_adverts, count(*) FILTER (copies > 1) AS n_repeated,
       avg((copies > 1)::INT) AS repeated_share, coalesce(max(copies), 0) AS max_rows,
       coalesce(max(periods) FILTER (copies > 1), 0) AS max_periods, count(*) FILTER (periods > 1) AS n_conflicts,
       n_conflicts = 0 AS is_safe
FROM adverts
