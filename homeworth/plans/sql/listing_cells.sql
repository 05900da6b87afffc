-- Every cell of the listings as text, nulls included.
SELECT * FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM listings)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
