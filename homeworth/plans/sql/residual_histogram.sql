WITH subsets AS (
    SELECT run_name, subset_name, list(e) AS errors, min(e) AS a, max(e) - min(e) AS r FROM $residual_subsets
    GROUP BY ALL
)
SELECT run_name, subset_name, bin_no, a + bin_no * r / 50 AS lo, a + (bin_no + 1) * r / 50 AS hi,
       len([e FOR e IN errors IF if(r = 0, 0, least(floor(50 * (e - a) / r), 49)) = bin_no]) AS n
FROM (SELECT *, unnest(range(if(r = 0, 1, 50)))::INT AS bin_no FROM subsets)
