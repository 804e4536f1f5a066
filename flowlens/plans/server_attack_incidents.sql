-- Predicted attacks per destination, split where more than a minute passes without any.
WITH s AS (
  SELECT DISTINCT seq, destination, source, prediction, try_strptime(ts_text, '%d/%m/%Y %H:%M:%S') AS event_time
  FROM scored_flows
), a AS (
  SELECT *, CASE WHEN event_time - lag(event_time) OVER w <= INTERVAL 60 SECOND THEN 0 ELSE 1 END AS opens
  FROM s WHERE prediction <> 0 AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY destination ORDER BY event_time, seq)
), n AS (
  SELECT *, sum(opens) OVER (PARTITION BY destination ORDER BY event_time, seq) AS incident FROM a
)
SELECT destination, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS attacks, count(DISTINCT source) AS sources
FROM n GROUP BY destination, incident
