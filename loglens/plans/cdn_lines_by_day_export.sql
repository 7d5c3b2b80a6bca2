-- Raw CDN log rows with the day named by their log file.
SELECT CASE WHEN regexp_matches(log_file, 'access-[0-9]{8}')
            THEN regexp_replace(regexp_extract(log_file, 'access-([0-9]{8})', 1), '([0-9]{4})([0-9]{2})([0-9]{2})', '\1-\2-\3')
       END AS day,
       value, log_file
FROM cdn_lines
