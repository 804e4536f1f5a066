-- Every active one-second window times every roster server, zero when it had no rows.
WITH s AS (
  SELECT DISTINCT seq, destination, prediction, try_strptime(ts_text, '%d/%m/%Y %H:%M:%S') AS event_time
  FROM scored_flows
), w AS (
  SELECT date_trunc('second', event_time) AS window_start, destination,
         count(*) AS traffic, count(*) FILTER (WHERE prediction <> 0) AS attacks
  FROM s WHERE event_time IS NOT NULL GROUP BY 1, 2
), active AS (SELECT DISTINCT window_start FROM w)
SELECT a.window_start, a.window_start + INTERVAL 1 SECOND AS window_end, r.address, r.slot,
       coalesce(w.traffic, 0) AS traffic, coalesce(w.attacks, 0) AS attacks,
       CAST(coalesce(w.traffic, 0) AS DOUBLE) AS traffic_rate, CAST(coalesce(w.attacks, 0) AS DOUBLE) AS attack_rate
FROM active a CROSS JOIN servers r
LEFT JOIN w ON w.window_start = a.window_start AND w.destination = r.address
