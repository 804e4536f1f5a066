-- Data lines split on every comma, with their field count and their file's header width.
WITH l AS (
  SELECT file_name, line_no, string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS fields, suffix(line, chr(13)) AS crlf
  FROM flow_csv_lines
), h AS (
  SELECT file_name, fields AS header, crlf FROM l WHERE line_no = 0
), d AS (
  SELECT file_name, line_no, fields FROM l WHERE line_no > 0
)
SELECT d.file_name, d.line_no, d.fields, CAST(len(d.fields) AS INTEGER) AS field_count,
       CAST(len(h.header) AS INTEGER) AS header_count
FROM d LEFT JOIN h USING (file_name)
