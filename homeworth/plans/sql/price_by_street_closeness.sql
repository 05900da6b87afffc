WITH nodes AS (
    SELECT node_id, min(p) AS p
    FROM (SELECT unnest([from_node, to_node]) AS node_id, unnest([points[1], points[-1]]) AS p FROM $street_lines)
    GROUP BY ALL
), nearest AS (
    SELECT row_id, unitprice, node_id, sqrt((longitude - p[1]) ** 2 + (latitude - p[2]) ** 2) AS distance
    FROM listings, nodes WHERE unitprice > 0 AND distance <= 0.4 * 0.011798952599750912::DOUBLE
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, node_id) = 1
)
SELECT quantile_class, count(*) AS n_listings, count(DISTINCT node_id) AS n_nodes, avg(unitprice) AS mean_unitprice,
       median(unitprice) AS median_unitprice
FROM nearest JOIN $street_closeness_map USING (node_id) GROUP BY ALL
