-- Whole-period traffic, attacks and attack share per roster server.
WITH d AS (
  SELECT destination, count(*) AS traffic, count(*) FILTER (WHERE prediction <> 0) AS attacks
  FROM (SELECT DISTINCT seq, destination, prediction FROM scored_flows)
  GROUP BY destination
)
SELECT s.address, s.slot, coalesce(d.traffic, 0) AS traffic, coalesce(d.attacks, 0) AS attacks,
       CASE WHEN coalesce(d.traffic, 0) > 0 THEN d.attacks / d.traffic END AS attack_share
FROM servers s LEFT JOIN d ON s.address = d.destination
