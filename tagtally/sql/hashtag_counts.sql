-- Occurrences of every hashtag.
SELECT hashtag, count(*) AS n FROM (@OCCURRENCES@) GROUP BY hashtag
