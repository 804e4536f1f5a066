-- The six-class report laid out as three rows with classes as columns c1..c6.
WITH stored AS (
  SELECT * FROM scored_flows
  QUALIFY row_number() OVER (PARTITION BY ts_text, source, destination ORDER BY seq DESC) = 1
), per_label AS (
  SELECT s.label, count(*) AS total, count(*) FILTER (WHERE t.label = s.label) AS correct
  FROM stored s LEFT JOIN traffic_classes t ON s.prediction = t.class_id
  WHERE s.label IS NOT NULL
  GROUP BY s.label
), r AS (
  SELECT row_number() OVER (ORDER BY total DESC, label) AS rank, label, total,
         (2000 * correct + total) // (2 * total) AS tenths
  FROM per_label
), top AS (
  SELECT rank, label, CAST(total AS VARCHAR) AS total_text,
         CAST(tenths // 10 AS VARCHAR) || '.' || CAST(tenths % 10 AS VARCHAR) || '%' AS acc_text
  FROM r WHERE rank <= 6
), m AS (SELECT * FROM (VALUES (1, 'Traffic Class'), (2, 'Accuracy'), (3, 'Total')) AS m(ord, metric))
SELECT m.metric,
  max(CASE WHEN rank = 1 THEN CASE m.ord WHEN 1 THEN label WHEN 2 THEN acc_text ELSE total_text END END) AS c1,
  max(CASE WHEN rank = 2 THEN CASE m.ord WHEN 1 THEN label WHEN 2 THEN acc_text ELSE total_text END END) AS c2,
  max(CASE WHEN rank = 3 THEN CASE m.ord WHEN 1 THEN label WHEN 2 THEN acc_text ELSE total_text END END) AS c3,
  max(CASE WHEN rank = 4 THEN CASE m.ord WHEN 1 THEN label WHEN 2 THEN acc_text ELSE total_text END END) AS c4,
  max(CASE WHEN rank = 5 THEN CASE m.ord WHEN 1 THEN label WHEN 2 THEN acc_text ELSE total_text END END) AS c5,
  max(CASE WHEN rank = 6 THEN CASE m.ord WHEN 1 THEN label WHEN 2 THEN acc_text ELSE total_text END END) AS c6
FROM m LEFT JOIN top ON true
GROUP BY m.ord, m.metric
ORDER BY m.ord
