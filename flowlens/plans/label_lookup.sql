-- Predicted class id to class name; unknown ids give null.
SELECT s.seq, s.prediction, t.label AS predicted_label
FROM (SELECT DISTINCT seq, prediction FROM scored_flows) s
LEFT JOIN traffic_classes t ON s.prediction = t.class_id
