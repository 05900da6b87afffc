WITH scaled AS (
    SELECT row_id, column_name || '_scaled' AS column_name,
           (x - min(x) OVER w) / if(min(x) OVER w = max(x) OVER w, 1, max(x) OVER w - min(x) OVER w) AS z
    FROM $listing_numbers WINDOW w AS (PARTITION BY column_name)
)
SELECT * FROM scaled PIVOT (max(z) FOR column_name IN ('price_scaled', 'unitprice_scaled', 'constructedarea_scaled'))
