WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT DISTINCT unnest([from_node, to_node]) AS node, unnest([to_node, from_node]) AS next FROM $street_lines
), walks (node_id, node, steps) AS (
    SELECT DISTINCT node, node, 0 FROM arcs
    UNION
    SELECT node_id, next, steps + 1 FROM walks JOIN arcs USING (node) WHERE steps < 5
)
SELECT node_id, count(*) AS n_reached, sum(steps)::BIGINT AS sum_steps,
       if(n_reached = 1, 0, ((n_reached - 1) / sum_steps) * ((n_reached - 1) / (count(*) OVER () - 1))) AS closeness
FROM (SELECT node_id, node, min(steps) AS steps FROM walks GROUP BY ALL) GROUP BY node_id
