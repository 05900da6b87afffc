WITH tails AS (
    SELECT column_name, x, quantile_cont(x, 0.995::DOUBLE) OVER (PARTITION BY column_name) AS cutoff
    FROM $listing_numbers WHERE column_name IN ('bathnumber', 'roomnumber', 'constructedarea', 'distance_to_avenue')
    QUALIFY x > cutoff
), shapes AS (
    SELECT column_name, cutoff, list(x) AS xs, count(*) AS m, min(x) AS a, max(x) - min(x) AS r,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS i
    FROM tails GROUP BY ALL
), layouts AS (
    SELECT *, if(r = 0, 1, ceil(greatest(log2(m) + 1, least(r * cbrt(m) / nullif(2 * i, 0), 2 * sqrt(m)))))::INT AS k
    FROM shapes
)
SELECT column_name, bin_no, cutoff, a + bin_no * r / k AS lo, lo + r / k AS hi,
       len([x FOR x IN xs IF if(r = 0, 0, least(floor(k * (x - a) / r), k - 1)) = bin_no]) AS n
FROM (SELECT *, unnest(range(k))::INT AS bin_no FROM layouts)
