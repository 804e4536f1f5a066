-- Distinct scored rows predicted as any class but benign (id 0).
SELECT DISTINCT seq, destination, label, prediction FROM scored_flows WHERE prediction <> 0
