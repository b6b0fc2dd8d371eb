-- Occurrences and tweet lines per (UTC day, hashtag), valid epochs only.
SELECT v.day, o.hashtag, count(*) AS n, count(DISTINCT (o.file, o.line_no)) AS tweets
FROM (@OCCURRENCES@) o JOIN (@VALID@) v USING (file, line_no)
GROUP BY v.day, o.hashtag
