-- (day, tag) with n >= 50 and n >= 3 * mean of the seven days before.
WITH d AS (SELECT v.day, o.hashtag, count(*) AS n
           FROM (@OCCURRENCES@) o JOIN (@VALID@) v USING (file, line_no)
           GROUP BY v.day, o.hashtag)
SELECT a.day, a.hashtag, a.n, coalesce(sum(b.n), 0) / 7.0 AS prev_avg
FROM d a LEFT JOIN d b ON b.hashtag = a.hashtag AND b.day BETWEEN a.day - 7 AND a.day - 1
WHERE a.n >= 50
GROUP BY a.day, a.hashtag, a.n
HAVING a.n >= 3 * (coalesce(sum(b.n), 0) / 7.0)
