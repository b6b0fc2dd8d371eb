-- Nation-labelled occurrences and tweets over the deduplicated feed.
WITH tags_in AS (SELECT DISTINCT hashtag AS tag FROM (@FEED_OCCURRENCES@)),
     lab AS (SELECT tag AS hashtag, country FROM (@LABELLED_TAGS@) WHERE country <> 'none')
SELECT lab.country, count(*) AS n, count(DISTINCT o.tweet_id) AS tweets
FROM (@FEED_OCCURRENCES@) o JOIN lab USING (hashtag) GROUP BY lab.country
