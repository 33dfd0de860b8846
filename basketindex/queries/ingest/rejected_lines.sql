SELECT line_id, file_name, reason, line_text FROM parsed_lines WHERE reason IS NOT NULL
