WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT unnest([node_a, node_b]) AS node, unnest([node_b, node_a]) AS next, length_m FROM $street_graph
), walks (node_id, node, metres, visited) AS (
    SELECT DISTINCT node, node, 0::DOUBLE, [node] FROM arcs
    UNION ALL
    SELECT node_id, next, metres + length_m, list_append(visited, next)
    FROM walks JOIN arcs USING (node) WHERE metres + length_m <= 400 AND NOT list_contains(visited, next)
), sums AS (
    SELECT node_id, count(*) AS n_reached, sum(metres ORDER BY metres) AS sum_distance_m,
           greatest(count(*) OVER () - 1, 1) AS n_others
    FROM (SELECT node_id, node, min(metres) AS metres FROM walks GROUP BY ALL) GROUP BY node_id
), scores AS (
    SELECT *, if(sum_distance_m = 0, 0, ((n_reached - 1) / sum_distance_m) * ((n_reached - 1) / n_others)) AS closeness
    FROM sums
)
SELECT * EXCLUDE (n_others), greatest(0, ceil(15 * (rank() OVER (ORDER BY closeness) - 1) / n_others) - 1)::INT
       AS quantile_class
FROM scores
