-- Correct and total predictions per true label over every distinct scored row.
WITH s AS (SELECT DISTINCT seq, label, prediction FROM scored_flows WHERE label IS NOT NULL),
per AS (
  SELECT s.label, count(*) FILTER (WHERE t.label = s.label) AS correct, count(*) AS total
  FROM s LEFT JOIN traffic_classes t ON s.prediction = t.class_id
  GROUP BY s.label
)
SELECT label, correct, total,
  CAST(((2000 * correct + total) // (2 * total)) // 10 AS VARCHAR) || '.' ||
  CAST(((2000 * correct + total) // (2 * total)) % 10 AS VARCHAR) || '%' AS accuracy
FROM per
