-- Class ids: labels numbered from 0 by descending row count, ties by label.
SELECT label, count(*) AS flows,
         CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS DOUBLE) AS label_index
  FROM labelled_flows WHERE label IS NOT NULL GROUP BY label
