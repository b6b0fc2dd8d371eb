-- One total per trimmed tag over all count files.
SELECT regexp_replace(hashtag, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS hashtag, sum(n) AS n, count(*) AS lines
FROM (@COUNT_LINES@) GROUP BY 1
