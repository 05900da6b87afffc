WITH pairs AS (
    SELECT column_name AS feature, x + 0 * price AS x, price + 0 * x AS y
    FROM $listing_numbers JOIN listings USING (row_id)
    WHERE column_name NOT IN ('price', 'unitprice', 'isparkingspaceincludedinprice')
), scores AS (
    SELECT feature, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r FROM pairs
    GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY r DESC NULLS LAST, feature)::INT AS place FROM scores
