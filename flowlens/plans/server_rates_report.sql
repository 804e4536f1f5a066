-- Current rate per series and roster server, with list position and overload flag.
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM rate_snapshots)
  QUALIFY row_number() OVER (PARTITION BY series ORDER BY t DESC, batch_id DESC) = 1
), u AS (
  SELECT series, t, batch_id,
         unnest(['a', 'b', 'c', 'd', 'e', 'f', 'g', 'h', 'i', 'j', 'k', 'l', 'm']) AS slot,
         unnest([a, b, c, d, e, f, g, h, i, j, k, l, m]) AS rate
  FROM latest
), r AS (
  SELECT address, slot, CAST(row_number() OVER (ORDER BY address) AS INTEGER) AS position FROM servers
)
SELECT u.series, timezone('UTC', u.t) AS t, u.batch_id, r.address, r.slot, r.position, u.rate,
       CASE WHEN u.rate IS NULL THEN NULL ELSE (u.series = 'traffic' AND u.rate > 300) END AS is_hot
FROM u JOIN r ON r.slot = u.slot
