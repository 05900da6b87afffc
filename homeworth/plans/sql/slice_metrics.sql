WITH slices (column_name, lo, hi) AS (
    VALUES ('constructedarea', 0, 60), ('constructedarea', 60, 120), ('constructedarea', 120, 1000),
           ('price', 0, 100000), ('price', 100000, 500000), ('price', 500000, 10000000),
           ('roomnumber', 0, 1), ('roomnumber', 2, 3), ('roomnumber', 4, 100),
           ('distance_to_city_center', 0, 2), ('distance_to_city_center', 2, 5), ('distance_to_city_center', 5, 50)
)
SELECT run_name, column_name, lo::BIGINT AS lo, hi::BIGINT AS hi, count(*) AS n, avg(price) AS mean_price, avg(e) AS me,
       avg(abs(e)) AS mae, avg(100 * e / actual) AS mpe, avg(ape) AS mape
FROM $usable_valuations JOIN listings USING (row_id) JOIN $listing_numbers USING (row_id)
JOIN slices USING (column_name)
WHERE x BETWEEN lo AND hi GROUP BY ALL
