-- Predicted attacks per one-minute window, destination and attack family.
WITH s AS (
  SELECT DISTINCT seq, destination, prediction, try_strptime(ts_text, '%d/%m/%Y %H:%M:%S') AS event_time
  FROM scored_flows
)
SELECT date_trunc('minute', s.event_time) AS window_start, s.destination, t.family,
       count(*) AS attacks, count(*) / 60.0 AS attack_rate
FROM s LEFT JOIN traffic_classes t ON s.prediction = t.class_id
WHERE s.event_time IS NOT NULL AND s.prediction <> 0
GROUP BY 1, 2, 3
