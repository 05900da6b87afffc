WITH reached AS (
    SELECT coalesce(last_stage, 1) AS last_stage FROM listings LEFT JOIN $staged_listings USING (row_id)
    WHERE row_id % 5 <> 0
), stages (stage_no, stage) AS (
    VALUES (1, 'split'), (2, 'placed'), (3, 'deduplicated'), (4, 'complete'), (5, 'resale'), (6, 'trimmed')
), counts AS (
    SELECT *, (SELECT count(*) FROM reached WHERE last_stage >= stage_no) AS rows_out FROM stages
), flows AS (
    SELECT stage_no, stage, coalesce(lag(rows_out) OVER (ORDER BY stage_no), (SELECT count(*) FROM listings))
           AS rows_in, rows_out
    FROM counts
)
SELECT *, (rows_in - rows_out) / nullif(rows_in, 0) AS lost_share FROM flows
