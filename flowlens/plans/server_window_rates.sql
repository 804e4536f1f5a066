-- Traffic and attacks per one-second event-time window and destination.
WITH s AS (
  SELECT DISTINCT seq, destination, prediction, try_strptime(ts_text, '%d/%m/%Y %H:%M:%S') AS event_time
  FROM scored_flows
)
SELECT date_trunc('second', event_time) AS window_start,
       date_trunc('second', event_time) + INTERVAL 1 SECOND AS window_end,
       destination, count(*) AS traffic, count(*) FILTER (WHERE prediction <> 0) AS attacks,
       CAST(count(*) AS DOUBLE) AS traffic_rate,
       CAST(count(*) FILTER (WHERE prediction <> 0) AS DOUBLE) AS attack_rate
FROM s WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
