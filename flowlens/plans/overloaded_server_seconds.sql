-- Seconds in which a destination received more than 300 flows.
WITH s AS (
  SELECT DISTINCT seq, destination, prediction, try_strptime(ts_text, '%d/%m/%Y %H:%M:%S') AS event_time
  FROM scored_flows
)
SELECT date_trunc('second', event_time) AS window_start, destination,
       count(*) AS traffic, count(*) FILTER (WHERE prediction <> 0) AS attacks
FROM s WHERE event_time IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 300
