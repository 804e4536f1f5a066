-- All distinct scored rows per destination.
SELECT destination, count(*) AS traffic FROM (SELECT DISTINCT seq, destination FROM scored_flows) GROUP BY destination
