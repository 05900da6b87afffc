WITH texts AS (
    SELECT assetid, adtypologyid, adoperationid, cityname, adtypology, adoperation,
           CASE WHEN isstudio = 1 THEN roomnumber::VARCHAR END AS studio_rooms,
           CASE WHEN caddwellingcount = 1 THEN floorclean::VARCHAR END AS single_dwelling_floor,
           builttypeid_3 || ',' || builttypeid_2 AS condition
    FROM listings
)
SELECT tally, value_text, count(*) AS n_rows FROM texts UNPIVOT (value_text FOR tally IN (COLUMNS(*))) GROUP BY ALL
