-- Stored rows whose predicted class is one of the six most frequent stored labels.
WITH stored AS (
  SELECT * FROM scored_flows
  QUALIFY row_number() OVER (PARTITION BY ts_text, source, destination ORDER BY seq DESC) = 1
), top AS (
  SELECT label FROM (SELECT label, count(*) AS n FROM stored WHERE label IS NOT NULL GROUP BY label)
  QUALIFY row_number() OVER (ORDER BY n DESC, label) <= 6
)
SELECT s.seq, s.label, t.label AS predicted_label
FROM stored s JOIN traffic_classes t ON s.prediction = t.class_id
WHERE t.label IN (SELECT label FROM top)
