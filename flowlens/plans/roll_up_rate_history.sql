-- Readings, mean, peak and 95th percentile of each server's rates, per hour and per day.
WITH s AS (
  SELECT DISTINCT series, t, batch_id, a, b, c, d, e, f, g, h, i, j, k, l, m FROM rate_snapshots
), u AS (
  UNPIVOT s ON a, b, c, d, e, f, g, h, i, j, k, l, m INTO NAME slot VALUE rate
), r AS (
  SELECT series, t, address, rate FROM u JOIN servers USING (slot) WHERE isfinite(rate)
), p AS (
  SELECT 'hour' AS period, date_trunc('hour', t) AS period_start, * FROM r
  UNION ALL SELECT 'day', date_trunc('day', t), * FROM r
), o AS (
  SELECT *, max(rate) OVER g AS peak, 100 * count(*) OVER (g ORDER BY rate) >= 95 * count(*) OVER g AS enough
  FROM p WINDOW g AS (PARTITION BY period, period_start, series, address)
)
SELECT period, period_start, series, address, count(*) AS readings, avg(rate) AS mean_rate, max(rate) AS peak_rate,
  min(t) FILTER (WHERE rate = peak) AS peak_at, min(rate) FILTER (WHERE enough) AS p95_rate
FROM o GROUP BY period, period_start, series, address
