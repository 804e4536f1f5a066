-- Summed correct over summed totals of the six most frequent stored labels.
WITH stored AS (
  SELECT * FROM scored_flows
  QUALIFY row_number() OVER (PARTITION BY ts_text, source, destination ORDER BY seq DESC) = 1
), per_label AS (
  SELECT s.label, count(*) AS total, count(*) FILTER (WHERE t.label = s.label) AS correct
  FROM stored s LEFT JOIN traffic_classes t ON s.prediction = t.class_id
  WHERE s.label IS NOT NULL
  GROUP BY s.label
), top AS (
  SELECT * FROM per_label QUALIFY row_number() OVER (ORDER BY total DESC, label) <= 6
), sums AS (
  SELECT CAST(coalesce(sum(correct), 0) AS BIGINT) AS correct, CAST(coalesce(sum(total), 0) AS BIGINT) AS total FROM top
)
SELECT correct, total,
       CASE WHEN total > 0 THEN
         CAST(((2000 * correct + total) // (2 * total)) // 10 AS VARCHAR) || '.' ||
         CAST(((2000 * correct + total) // (2 * total)) % 10 AS VARCHAR) || '%' END AS accuracy
FROM sums
