-- Typed count lines.
SELECT file, line_no, hashtag, n FROM (@COUNT_LINES@)
