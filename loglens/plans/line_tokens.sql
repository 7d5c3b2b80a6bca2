-- One row per token occurrence of the text lines.
SELECT source_file, make_timestamp(epoch_us(arrived)) AS arrived, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines
