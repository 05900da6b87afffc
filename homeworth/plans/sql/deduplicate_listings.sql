SELECT * FROM listings QUALIFY row_id = max(row_id) OVER (PARTITION BY assetid)
