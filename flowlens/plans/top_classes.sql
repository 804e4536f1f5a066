-- The six most frequent non-null true labels, ties by label.
WITH c AS (
  SELECT label, count(*) AS flows
  FROM (SELECT DISTINCT seq, label FROM scored_flows)
  WHERE label IS NOT NULL
  GROUP BY label
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY flows DESC, label) AS INTEGER) AS rank, label, flows FROM c
)
SELECT rank, label, flows FROM r WHERE rank <= 6
