SELECT row_id, assetid, period_ym, price, row_number() OVER (advert ORDER BY row_id) AS copy_no,
       count(*) OVER advert AS n_copies, row_id = max(row_id) OVER advert AS is_kept,
       count(DISTINCT period_ym) OVER advert > 1 AS has_conflict
FROM listings WINDOW advert AS (PARTITION BY assetid) QUALIFY n_copies > 1
