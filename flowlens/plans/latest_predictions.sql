-- The stored-predictions table: one row per flow key, highest seq wins.
SELECT ts_text, source, destination, seq, batch_id, label, prediction
FROM scored_flows
QUALIFY row_number() OVER (PARTITION BY ts_text, source, destination ORDER BY seq DESC) = 1
