-- Each distinct raw feature text of accepted lines, its model number and how often it occurs.
WITH l AS (
  SELECT file_name, line_no, string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS fields, suffix(line, chr(13)) AS crlf
  FROM flow_csv_lines
), h AS (
  SELECT file_name, fields AS header, crlf FROM l WHERE line_no = 0
), d AS (
  SELECT file_name, line_no, fields FROM l WHERE line_no > 0
), hp AS (
  SELECT file_name, len(header) AS width,
         list_position(header, 'Bwd Pkt Len Min') AS p0,
         list_position(header, 'Subflow Fwd Byts') AS p1,
         list_position(header, 'TotLen Fwd Pkts') AS p2,
         list_position(header, 'Fwd Pkt Len Mean') AS p3,
         list_position(header, 'Bwd Pkt Len Std') AS p4,
         list_position(header, 'Flow IAT Mean') AS p5,
         list_position(header, 'Fwd IAT Min') AS p6,
         list_position(header, 'Flow Duration') AS p7,
         list_position(header, 'Flow IAT Std') AS p8,
         list_position(header, 'Active Min') AS p9,
         list_position(header, 'Active Mean') AS p10,
         list_position(header, 'Bwd IAT Mean') AS p11,
         list_position(header, 'Fwd IAT Mean') AS p12,
         list_position(header, 'Init Fwd Win Byts') AS p13,
         list_position(header, 'Fwd PSH Flags') AS p14,
         list_position(header, 'SYN Flag Cnt') AS p15,
         list_position(header, 'Fwd Pkts/s') AS p16,
         list_position(header, 'Init Bwd Win Byts') AS p17,
         list_position(header, 'Bwd Pkts/s') AS p18,
         list_position(header, 'PSH Flag Cnt') AS p19,
         list_position(header, 'Pkt Size Avg') AS p20,
         list_position(header, 'Label') AS p21,
         list_position(header, 'Source') AS p22,
         list_position(header, 'Destination') AS p23,
         list_position(header, 'Timestamp') AS p24
  FROM h
), acc AS (SELECT * FROM hp WHERE p0 IS NOT NULL AND p0 > 0 AND p1 IS NOT NULL AND p1 > 0 AND p2 IS NOT NULL AND p2 > 0 AND p3 IS NOT NULL AND p3 > 0 AND p4 IS NOT NULL AND p4 > 0 AND p5 IS NOT NULL AND p5 > 0 AND p6 IS NOT NULL AND p6 > 0 AND p7 IS NOT NULL AND p7 > 0 AND p8 IS NOT NULL AND p8 > 0 AND p9 IS NOT NULL AND p9 > 0 AND p10 IS NOT NULL AND p10 > 0 AND p11 IS NOT NULL AND p11 > 0 AND p12 IS NOT NULL AND p12 > 0 AND p13 IS NOT NULL AND p13 > 0 AND p14 IS NOT NULL AND p14 > 0 AND p15 IS NOT NULL AND p15 > 0 AND p16 IS NOT NULL AND p16 > 0 AND p17 IS NOT NULL AND p17 > 0 AND p18 IS NOT NULL AND p18 > 0 AND p19 IS NOT NULL AND p19 > 0 AND p20 IS NOT NULL AND p20 > 0 AND p21 IS NOT NULL AND p21 > 0 AND p22 IS NOT NULL AND p22 > 0 AND p23 IS NOT NULL AND p23 > 0 AND p24 IS NOT NULL AND p24 > 0
), p AS (
  SELECT d.file_name, d.line_no,
         d.fields[acc.p0] AS bwd_pkt_len_min,
         d.fields[acc.p1] AS subflow_fwd_byts,
         d.fields[acc.p2] AS totlen_fwd_pkts,
         d.fields[acc.p3] AS fwd_pkt_len_mean,
         d.fields[acc.p4] AS bwd_pkt_len_std,
         d.fields[acc.p5] AS flow_iat_mean,
         d.fields[acc.p6] AS fwd_iat_min,
         d.fields[acc.p7] AS flow_duration,
         d.fields[acc.p8] AS flow_iat_std,
         d.fields[acc.p9] AS active_min,
         d.fields[acc.p10] AS active_mean,
         d.fields[acc.p11] AS bwd_iat_mean,
         d.fields[acc.p12] AS fwd_iat_mean,
         d.fields[acc.p13] AS init_fwd_win_byts,
         d.fields[acc.p14] AS fwd_psh_flags,
         d.fields[acc.p15] AS syn_flag_cnt,
         d.fields[acc.p16] AS fwd_pkts_per_s,
         d.fields[acc.p17] AS init_bwd_win_byts,
         d.fields[acc.p18] AS bwd_pkts_per_s,
         d.fields[acc.p19] AS psh_flag_cnt,
         d.fields[acc.p20] AS pkt_size_avg,
         d.fields[acc.p21] AS label,
         d.fields[acc.p22] AS source,
         d.fields[acc.p23] AS destination,
         d.fields[acc.p24] AS ts_text
  FROM d JOIN acc USING (file_name)
  WHERE len(d.fields) = acc.width
), t AS (
  SELECT unnest([bwd_pkt_len_min, subflow_fwd_byts, totlen_fwd_pkts, fwd_pkt_len_mean, bwd_pkt_len_std, flow_iat_mean, fwd_iat_min, flow_duration, flow_iat_std, active_min, active_mean, bwd_iat_mean, fwd_iat_mean, init_fwd_win_byts, fwd_psh_flags, syn_flag_cnt, fwd_pkts_per_s, init_bwd_win_byts, bwd_pkts_per_s, psh_flag_cnt, pkt_size_avg]) AS token FROM p
)
SELECT token, CASE WHEN regexp_full_match(trim(token), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(token) AS FLOAT)) THEN TRY_CAST(trim(token) AS FLOAT) ELSE CAST(0 AS FLOAT) END AS value, count(*) AS uses
FROM t GROUP BY token
