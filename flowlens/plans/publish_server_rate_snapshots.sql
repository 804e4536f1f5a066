-- Per one-second window: every destination seen, plus a zero row for each roster server not seen.
WITH s AS (
  SELECT DISTINCT seq, destination, prediction, try_strptime(ts_text, '%d/%m/%Y %H:%M:%S') AS event_time
  FROM scored_flows
), w AS (
  SELECT date_trunc('second', event_time) AS window_start, destination,
         count(*) AS traffic, count(*) FILTER (WHERE prediction <> 0) AS attacks
  FROM s WHERE event_time IS NOT NULL GROUP BY 1, 2
), zeros AS (
  SELECT a.window_start, r.address AS destination, 0 AS traffic, 0 AS attacks
  FROM (SELECT DISTINCT window_start FROM w) a CROSS JOIN servers r
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.window_start = a.window_start AND w.destination = r.address)
), u AS (SELECT * FROM w UNION ALL SELECT * FROM zeros)
SELECT window_start, window_start + INTERVAL 1 SECOND AS window_end, destination,
       CAST(traffic AS BIGINT) AS traffic, CAST(attacks AS BIGINT) AS attacks,
       CAST(traffic AS DOUBLE) AS traffic_rate, CAST(attacks AS DOUBLE) AS attack_rate
FROM u
