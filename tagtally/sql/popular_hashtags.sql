-- Hashtags with at least 50 occurrences.
SELECT hashtag, count(*) AS n FROM (@OCCURRENCES@) GROUP BY hashtag HAVING count(*) >= 50
