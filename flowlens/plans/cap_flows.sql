-- The first 10,000,000 data lines in file and line order.
SELECT file_name, line_no, position FROM (
  SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS position
  FROM flow_csv_lines WHERE line_no > 0
) WHERE position <= 10000000
