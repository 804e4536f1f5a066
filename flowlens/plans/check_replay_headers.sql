-- Per replay file: header width, missing required names, acceptance, data and bad line counts.
WITH l AS (
  SELECT file_name, line_no, string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS fields, suffix(line, chr(13)) AS crlf
  FROM flow_csv_lines
), h AS (
  SELECT file_name, fields AS header, crlf FROM l WHERE line_no = 0
), d AS (
  SELECT file_name, line_no, fields FROM l WHERE line_no > 0
), req AS (
  SELECT ['Bwd Pkt Len Min', 'Subflow Fwd Byts', 'TotLen Fwd Pkts', 'Fwd Pkt Len Mean', 'Bwd Pkt Len Std', 'Flow IAT Mean', 'Fwd IAT Min', 'Flow Duration', 'Flow IAT Std', 'Active Min', 'Active Mean', 'Bwd IAT Mean', 'Fwd IAT Mean', 'Init Fwd Win Byts', 'Fwd PSH Flags', 'SYN Flag Cnt', 'Fwd Pkts/s', 'Init Bwd Win Byts', 'Bwd Pkts/s', 'PSH Flag Cnt', 'Pkt Size Avg', 'Label', 'Source', 'Destination', 'Timestamp'] AS names
), hm AS (
  SELECT file_name, header, crlf,
         list_filter((SELECT names FROM req), lambda x: NOT list_contains(header, x)) AS missing
  FROM h
), counts AS (
  SELECT d.file_name, count(*) AS data_lines,
         count(*) FILTER (WHERE h.header IS NULL OR len(d.fields) <> len(h.header)) AS bad_lines
  FROM d LEFT JOIN h USING (file_name)
  GROUP BY d.file_name
)
SELECT coalesce(hm.file_name, counts.file_name) AS file_name, CAST(len(hm.header) AS INTEGER) AS header_columns,
       hm.missing, len(hm.missing) = 0 AS accepted,
       CAST(coalesce(counts.data_lines, 0) AS BIGINT) AS data_lines, CAST(coalesce(counts.bad_lines, 0) AS BIGINT) AS bad_lines,
       hm.crlf
FROM hm FULL JOIN counts ON hm.file_name = counts.file_name
