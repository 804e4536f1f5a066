-- Each active one-second window as a traffic row and an attack row with one column per slot.
WITH s AS (
  SELECT DISTINCT seq, destination, prediction, try_strptime(ts_text, '%d/%m/%Y %H:%M:%S') AS event_time
  FROM scored_flows
), w AS (
  SELECT date_trunc('second', event_time) AS window_start, destination,
         count(*) AS traffic, count(*) FILTER (WHERE prediction <> 0) AS attacks
  FROM s WHERE event_time IS NOT NULL GROUP BY 1, 2
), tagged AS (
  SELECT w.*, r.slot FROM w LEFT JOIN servers r ON r.address = w.destination
), series AS (SELECT * FROM (VALUES ('traffic'), ('attack')) AS v(series))
SELECT series.series, window_start, window_start + INTERVAL 1 SECOND AS window_end,
  CAST(sum(CASE WHEN slot = 'a' THEN CASE series.series WHEN 'traffic' THEN traffic ELSE attacks END ELSE 0 END) AS DOUBLE) AS a,
  CAST(sum(CASE WHEN slot = 'b' THEN CASE series.series WHEN 'traffic' THEN traffic ELSE attacks END ELSE 0 END) AS DOUBLE) AS b,
  CAST(sum(CASE WHEN slot = 'c' THEN CASE series.series WHEN 'traffic' THEN traffic ELSE attacks END ELSE 0 END) AS DOUBLE) AS c,
  CAST(sum(CASE WHEN slot = 'd' THEN CASE series.series WHEN 'traffic' THEN traffic ELSE attacks END ELSE 0 END) AS DOUBLE) AS d,
  CAST(sum(CASE WHEN slot = 'e' THEN CASE series.series WHEN 'traffic' THEN traffic ELSE attacks END ELSE 0 END) AS DOUBLE) AS e,
  CAST(sum(CASE WHEN slot = 'f' THEN CASE series.series WHEN 'traffic' THEN traffic ELSE attacks END ELSE 0 END) AS DOUBLE) AS f,
  CAST(sum(CASE WHEN slot = 'g' THEN CASE series.series WHEN 'traffic' THEN traffic ELSE attacks END ELSE 0 END) AS DOUBLE) AS g,
  CAST(sum(CASE WHEN slot = 'h' THEN CASE series.series WHEN 'traffic' THEN traffic ELSE attacks END ELSE 0 END) AS DOUBLE) AS h,
  CAST(sum(CASE WHEN slot = 'i' THEN CASE series.series WHEN 'traffic' THEN traffic ELSE attacks END ELSE 0 END) AS DOUBLE) AS i,
  CAST(sum(CASE WHEN slot = 'j' THEN CASE series.series WHEN 'traffic' THEN traffic ELSE attacks END ELSE 0 END) AS DOUBLE) AS j,
  CAST(sum(CASE WHEN slot = 'k' THEN CASE series.series WHEN 'traffic' THEN traffic ELSE attacks END ELSE 0 END) AS DOUBLE) AS k,
  CAST(sum(CASE WHEN slot = 'l' THEN CASE series.series WHEN 'traffic' THEN traffic ELSE attacks END ELSE 0 END) AS DOUBLE) AS l,
  CAST(sum(CASE WHEN slot = 'm' THEN CASE series.series WHEN 'traffic' THEN traffic ELSE attacks END ELSE 0 END) AS DOUBLE) AS m
FROM tagged CROSS JOIN series
GROUP BY series.series, window_start
