-- Scored rows per true label, copies of a seq counted once.
SELECT label, count(*) AS flows
FROM (SELECT DISTINCT seq, label FROM scored_flows)
GROUP BY label
