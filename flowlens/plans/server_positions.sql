-- Distinct destinations numbered in byte-wise text order.
SELECT destination, CAST(row_number() OVER (ORDER BY destination) AS INTEGER) AS position
FROM (SELECT DISTINCT destination FROM scored_flows)
