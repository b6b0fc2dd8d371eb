-- Tweets per number of hashtag occurrences.
SELECT CAST(len(regexp_extract_all(text, '@HASHTAG_RE@')) AS BIGINT) AS k, count(*) AS tweets
FROM (@TWEETS@) GROUP BY 1
