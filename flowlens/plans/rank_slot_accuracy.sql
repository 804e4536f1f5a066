-- Cumulative accuracy per rank slot: i-th largest correct count and i-th largest total per batch.
WITH s AS (SELECT DISTINCT seq, batch_id, label, prediction FROM scored_flows),
per AS (
  SELECT s.batch_id, s.label, count(*) AS total, count(*) FILTER (WHERE t.label = s.label) AS correct
  FROM s LEFT JOIN traffic_classes t ON s.prediction = t.class_id
  WHERE s.label IS NOT NULL
  GROUP BY s.batch_id, s.label
), tot AS (
  SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY total DESC, label) AS slot, total FROM per
), cor AS (
  SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY correct DESC, label) AS slot, correct
  FROM per WHERE correct > 0
), grid AS (
  SELECT b.batch_id, g.slot FROM (SELECT DISTINCT batch_id FROM scored_flows) b, range(1, 7) AS g(slot)
), slots AS (
  SELECT grid.batch_id, grid.slot, coalesce(cor.correct, 0) AS correct, coalesce(tot.total, 0) AS total
  FROM grid LEFT JOIN tot USING (batch_id, slot) LEFT JOIN cor USING (batch_id, slot)
), all_slots AS (
  SELECT * FROM slots
  UNION ALL
  SELECT batch_id, 7 AS slot, sum(correct), sum(total) FROM slots GROUP BY batch_id
), cum AS (
  SELECT batch_id, CAST(slot AS INTEGER) AS slot,
    CAST(sum(correct) OVER (PARTITION BY slot ORDER BY batch_id) AS BIGINT) AS cum_correct,
    CAST(sum(total) OVER (PARTITION BY slot ORDER BY batch_id) AS BIGINT) AS cum_total
  FROM all_slots
)
SELECT batch_id, slot, cum_correct, cum_total,
  CASE WHEN cum_total > 0 THEN
    CAST(((2000 * cum_correct + cum_total) // (2 * cum_total)) // 10 AS VARCHAR) || '.' ||
    CAST(((2000 * cum_correct + cum_total) // (2 * cum_total)) % 10 AS VARCHAR) || '%' END AS accuracy
FROM cum
