WITH marked AS (
    SELECT period_ym, row_id % 5 = 0 AS is_test,
           assetid IN (SELECT assetid FROM listings WHERE row_id % 5 <> 0) AS is_known
    FROM listings
)
SELECT period_ym, count(*) FILTER (is_test) AS n_test, count(*) FILTER (is_test AND is_known) AS n_leaked,
       n_leaked / nullif(n_test, 0) AS leaked_share
FROM marked GROUP BY period_ym
