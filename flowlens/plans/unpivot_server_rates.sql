-- Wide rate snapshots back to one row per snapshot and slot, named by roster address.
WITH s AS (SELECT DISTINCT * FROM rate_snapshots),
u AS (
  SELECT series, t, batch_id,
         unnest(['a', 'b', 'c', 'd', 'e', 'f', 'g', 'h', 'i', 'j', 'k', 'l', 'm']) AS slot,
         unnest([a, b, c, d, e, f, g, h, i, j, k, l, m]) AS rate
  FROM s
)
SELECT u.series, timezone('UTC', u.t) AS t, u.batch_id, u.slot, r.address, u.rate
FROM u LEFT JOIN servers r ON r.slot = u.slot
