-- Per destination: rows counted by the stream, rows kept by the keyed store, and the gap.
WITH stream AS (
  SELECT destination, count(*) AS stream_rows FROM (SELECT DISTINCT seq, destination FROM scored_flows) GROUP BY destination
), stored AS (
  SELECT destination, count(*) AS stored_rows FROM (SELECT DISTINCT ts_text, source, destination FROM scored_flows) GROUP BY destination
)
SELECT destination, stream_rows, stored_rows, stream_rows - stored_rows AS overwritten
FROM stream JOIN stored USING (destination)
