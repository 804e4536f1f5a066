-- Predicted attacks per destination; destinations without any are absent.
SELECT destination, count(*) AS attacks
FROM (SELECT DISTINCT seq, destination, prediction FROM scored_flows)
WHERE prediction <> 0
GROUP BY destination
