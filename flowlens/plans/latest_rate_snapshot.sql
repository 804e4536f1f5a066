-- The newest snapshot per series: greatest t, ties to the higher batch_id.
SELECT series, timezone('UTC', t) AS t, batch_id, a, b, c, d, e, f, g, h, i, j, k, l, m
FROM (SELECT DISTINCT * FROM rate_snapshots)
QUALIFY row_number() OVER (PARTITION BY series ORDER BY t DESC, batch_id DESC) = 1
