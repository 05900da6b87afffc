WITH measures AS (
    UNPIVOT (SELECT row_id, assetid, price, 2018 - cadconstructionyear AS age, caddwellingcount, roomnumber, bathnumber
        FROM listings)
    ON age, caddwellingcount, roomnumber, bathnumber INTO NAME column_name VALUE extreme_value
)
SELECT column_name, 'max' AS extreme, row_id, extreme_value, assetid, price FROM measures
QUALIFY extreme_value = max(extreme_value) OVER (PARTITION BY column_name)
UNION ALL
SELECT column_name, 'min', row_id, extreme_value, assetid, price FROM measures
WHERE column_name IN ('roomnumber', 'bathnumber')
QUALIFY extreme_value = min(extreme_value) OVER (PARTITION BY column_name)
