-- Predicted attacks per destination and predicted class name.
SELECT s.destination, t.label AS predicted_label, count(*) AS flows
FROM (SELECT DISTINCT seq, destination, prediction FROM scored_flows) s
LEFT JOIN traffic_classes t ON s.prediction = t.class_id
WHERE s.prediction <> 0
GROUP BY s.destination, t.label
