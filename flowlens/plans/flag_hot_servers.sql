-- One-second window rates per destination, flagged when traffic is above 300 per second.
WITH s AS (
  SELECT DISTINCT seq, destination, prediction, try_strptime(ts_text, '%d/%m/%Y %H:%M:%S') AS event_time
  FROM scored_flows
), w AS (
  SELECT date_trunc('second', event_time) AS window_start, destination,
         count(*) AS traffic, count(*) FILTER (WHERE prediction <> 0) AS attacks
  FROM s WHERE event_time IS NOT NULL GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 1 SECOND AS window_end, destination, traffic, attacks,
       CAST(traffic AS DOUBLE) AS traffic_rate, CAST(attacks AS DOUBLE) AS attack_rate, traffic > 300 AS is_hot
FROM w
