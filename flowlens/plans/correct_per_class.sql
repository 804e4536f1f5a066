-- Correct predictions per label: the class name of the predicted id equals the label.
WITH s AS (SELECT DISTINCT seq, label, prediction FROM scored_flows)
SELECT s.label, count(*) AS correct
FROM s JOIN traffic_classes c ON s.prediction = c.class_id
WHERE c.label = s.label
GROUP BY s.label
