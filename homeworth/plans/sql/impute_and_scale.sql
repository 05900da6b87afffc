WITH filled AS (
    SELECT row_id, column_name, coalesce(x, median(x) FILTER (row_id % 5 <> 0) OVER (PARTITION BY column_name)) AS x
    FROM $listing_numbers
), fitted AS (
    SELECT column_name, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS spread FROM filled
    WHERE row_id % 5 <> 0 GROUP BY ALL
), scaled AS (
    SELECT row_id, if(row_id % 5 = 0, 'test', 'train') AS split, column_name, (x - centre) / spread AS z
    FROM filled LEFT JOIN fitted USING (column_name)
)
SELECT * FROM scaled PIVOT (max(z) FOR column_name IN (
    'constructedarea', 'roomnumber', 'bathnumber', 'haslift', 'parkingspaceprice', 'constructionyear', 'floorclean',
    'flatlocationid', 'cadconstructionyear', 'cadmaxbuildingfloor', 'caddwellingcount', 'cadastralqualityid',
    'distance_to_city_center', 'distance_to_metro', 'distance_to_avenue'
))
