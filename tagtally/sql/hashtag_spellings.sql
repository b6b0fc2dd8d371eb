-- Occurrences per (hashtag, spelling as written).
SELECT hashtag, spelling, count(*) AS n FROM (@OCCURRENCES@) GROUP BY hashtag, spelling
