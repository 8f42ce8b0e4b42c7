SELECT line_no, Artists
FROM clean_soundtrack_lines
