-- Hashtag occurrences and distinct tweets over the deduplicated feed.
SELECT hashtag, count(*) AS n, count(DISTINCT tweet_id) AS tweets FROM (@FEED_OCCURRENCES@) GROUP BY hashtag
