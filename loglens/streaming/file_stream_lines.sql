-- Every landed text line with its file.
SELECT value, source_file FROM text_lines
