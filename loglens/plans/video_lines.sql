-- Raw CDN log lines that request a numbered .mp4 video.
SELECT value AS line, log_file FROM cdn_lines WHERE regexp_matches(value, '[0-9]+\.mp4')
