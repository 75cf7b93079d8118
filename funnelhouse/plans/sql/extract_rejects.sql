SELECT source_file, line_no, reason, bad_column, bad_value, line_text
FROM checked_lines WHERE is_record AND reason IS NOT NULL
