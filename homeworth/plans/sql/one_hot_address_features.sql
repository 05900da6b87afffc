WITH cells AS (
    SELECT row_id, if(row_id % 5 = 0, 'test', 'train') AS split, unnest([1, 2, 3]) AS position,
           unnest([via_clase, district, neighbourhood]) AS category
    FROM $match_listings_to_addresses
), indicators AS (
    SELECT position, category, count(*) AS n, (row_number() OVER (ORDER BY position, category) - 1)::INT AS number
    FROM cells WHERE split = 'train' AND category IS NOT NULL GROUP BY position, category
), modes AS (SELECT position, first(category ORDER BY n DESC, category) AS commonest FROM indicators GROUP BY ALL)
SELECT row_id, split, (SELECT count(*)::INT FROM indicators) AS n_indicators,
       max(number) FILTER (c.position = 1) AS via_clase_index, max(number) FILTER (c.position = 2) AS district_index,
       max(number) FILTER (c.position = 3) AS neighbourhood_index
FROM cells c LEFT JOIN modes USING (position)
LEFT JOIN indicators i ON i.position = c.position AND i.category = coalesce(c.category, commonest)
GROUP BY row_id, split
