-- One-second windows where exactly 13 destinations have traffic and 13 have attacks.
WITH s AS (
  SELECT DISTINCT seq, destination, prediction, try_strptime(ts_text, '%d/%m/%Y %H:%M:%S') AS event_time
  FROM scored_flows
), w AS (
  SELECT date_trunc('second', event_time) AS window_start, destination,
         count(*) FILTER (WHERE prediction <> 0) AS attacks
  FROM s WHERE event_time IS NOT NULL GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 1 SECOND AS window_end,
       CAST(count(*) AS INTEGER) AS servers, CAST(count(*) FILTER (WHERE attacks > 0) AS INTEGER) AS attacked
FROM w GROUP BY window_start
HAVING count(*) = 13 AND count(*) FILTER (WHERE attacks > 0) = 13
