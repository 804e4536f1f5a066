-- Recall of the six most frequent labels in the stored population (latest row per key).
WITH stored AS (
  SELECT * FROM scored_flows
  QUALIFY row_number() OVER (PARTITION BY ts_text, source, destination ORDER BY seq DESC) = 1
), per_label AS (
  SELECT s.label, count(*) AS total, count(*) FILTER (WHERE t.label = s.label) AS correct
  FROM stored s LEFT JOIN traffic_classes t ON s.prediction = t.class_id
  WHERE s.label IS NOT NULL
  GROUP BY s.label
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY total DESC, label) AS INTEGER) AS rank, label, total, correct,
         (2000 * correct + total) // (2 * total) AS tenths
  FROM per_label
)
SELECT rank, label, total, correct,
       CAST(tenths // 10 AS VARCHAR) || '.' || CAST(tenths % 10 AS VARCHAR) || '%' AS accuracy
FROM r WHERE rank <= 6
