-- The ten sources with the most predicted attack flows.
WITH a AS (
  SELECT source, count(*) AS attacks, count(DISTINCT destination) AS servers
  FROM (SELECT DISTINCT seq, source, destination, prediction FROM scored_flows)
  WHERE prediction <> 0
  GROUP BY source
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY attacks DESC, source) AS INTEGER) AS rank, source, attacks, servers FROM a
)
SELECT rank, source, attacks, servers FROM r WHERE rank <= 10
