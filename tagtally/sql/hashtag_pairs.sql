-- Pairs of different tags sharing at least 50 tweet lines.
WITH lt AS (SELECT DISTINCT file, line_no, hashtag FROM (@OCCURRENCES@))
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS tweets
FROM lt a JOIN lt b ON a.file = b.file AND a.line_no = b.line_no AND a.hashtag < b.hashtag
GROUP BY 1, 2 HAVING count(*) >= 50
