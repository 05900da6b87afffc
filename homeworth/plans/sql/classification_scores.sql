WITH used AS (SELECT run_name, true_class AS t, predicted_class AS p FROM class_predictions
    WHERE t IS NOT NULL AND p IS NOT NULL),
classes AS (SELECT DISTINCT run_name, unnest([t, p]) AS c FROM used),
per_class AS (
    SELECT run_name, c, count(*) FILTER (t = c AND p = c) AS tp, count(*) FILTER (t <> c AND p = c) AS fp,
           count(*) FILTER (t = c AND p <> c) AS fn, count(DISTINCT t) = 2 AS is_binary, avg((t = p)::INT) AS accuracy
    FROM classes JOIN used USING (run_name) GROUP BY ALL
), weighted AS (
    SELECT *, if(is_binary, (c = 1)::INT, 1 / count(*) OVER (PARTITION BY run_name)) AS w FROM per_class
), scores AS (
    SELECT run_name, if(is_binary, 'binary', 'macro') AS averaging, accuracy,
           sum(w * tp / greatest(tp + fp, 1)) AS precision_score, sum(w * tp / greatest(tp + fn, 1)) AS recall_score,
           sum(w * 2 * tp / greatest(2 * tp + fp + fn, 1)) AS f1_score
    FROM weighted GROUP BY ALL
)
SELECT run_name, a.c AS true_class, b.c AS predicted_class,
       (SELECT count(*) FROM used u WHERE u.run_name = a.run_name AND t = a.c AND p = b.c) AS n,
       scores.* EXCLUDE (run_name)
FROM classes a JOIN classes b USING (run_name) JOIN scores USING (run_name)
