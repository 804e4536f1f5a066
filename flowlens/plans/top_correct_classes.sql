-- The six labels with the most correct predictions, ties by label.
WITH s AS (SELECT DISTINCT seq, label, prediction FROM scored_flows),
c AS (
  SELECT s.label, count(*) AS correct
  FROM s JOIN traffic_classes t ON s.prediction = t.class_id
  WHERE t.label = s.label
  GROUP BY s.label
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY correct DESC, label) AS INTEGER) AS rank, label, correct FROM c
)
SELECT rank, label, correct FROM r WHERE rank <= 6
