-- Distinct scored rows whose predicted class name equals their label.
SELECT s.seq, s.label, s.destination
FROM (SELECT DISTINCT seq, label, destination, prediction FROM scored_flows) s
JOIN traffic_classes t ON s.prediction = t.class_id
WHERE t.label = s.label
