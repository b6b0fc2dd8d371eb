-- Count lines with the nation of the longest needle inside the trimmed tag, then smallest key.
SELECT file, line_no, hashtag, n,
       (SELECT a.country FROM (@NEEDLES@) a WHERE contains(c.t, a.needle)
        ORDER BY a.nlen DESC, a.key LIMIT 1) AS alias_country
FROM (SELECT *, regexp_replace(hashtag, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS t FROM (@COUNT_LINES@)) c
