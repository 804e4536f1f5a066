-- Distinct scored rows per true label and predicted class name.
SELECT s.label, t.label AS predicted_label, count(*) AS flows
FROM (SELECT DISTINCT seq, label, prediction FROM scored_flows) s
LEFT JOIN traffic_classes t ON s.prediction = t.class_id
GROUP BY s.label, t.label
