-- After each batch: cumulative per-label accuracy of the six largest labels, and their sum as rank 7.
WITH s AS (SELECT DISTINCT seq, batch_id, label, prediction FROM scored_flows),
per AS (
  SELECT s.batch_id, s.label, count(*) AS total, count(*) FILTER (WHERE t.label = s.label) AS correct
  FROM s LEFT JOIN traffic_classes t ON s.prediction = t.class_id
  WHERE s.label IS NOT NULL
  GROUP BY s.batch_id, s.label
), batches AS (SELECT DISTINCT batch_id FROM scored_flows),
cum AS (
  SELECT b.batch_id, p.label, sum(p.total) AS total, sum(p.correct) AS correct
  FROM batches b JOIN per p ON p.batch_id <= b.batch_id
  GROUP BY b.batch_id, p.label
), ranked AS (
  SELECT batch_id, label, correct, total,
         row_number() OVER (PARTITION BY batch_id ORDER BY total DESC, label) AS rank
  FROM cum
), top AS (
  SELECT batch_id, rank, label, correct, total FROM ranked WHERE rank <= 6
  UNION ALL
  SELECT batch_id, 7 AS rank, NULL AS label, sum(correct), sum(total) FROM ranked WHERE rank <= 6 GROUP BY batch_id
)
SELECT batch_id, CAST(rank AS INTEGER) AS rank, label, CAST(correct AS BIGINT) AS correct, CAST(total AS BIGINT) AS total,
  CAST(((2000 * correct + total) // (2 * total)) // 10 AS VARCHAR) || '.' ||
  CAST(((2000 * correct + total) // (2 * total)) % 10 AS VARCHAR) || '%' AS accuracy
FROM top
