-- Per hashtag: occurrences, lines, distinct ids, first and last UTC day of valid lines.
WITH o AS (@OCCURRENCES@),
     t AS (SELECT file, line_no, tweet_id,
                  CASE WHEN regexp_full_match(epoch_raw, '[+-]?[0-9]+')
                        AND TRY_CAST(epoch_raw AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
                       THEN CAST(DATE '1970-01-01' + CAST(floor(TRY_CAST(epoch_raw AS BIGINT) / 86400000) AS INTEGER) AS DATE)
                  END AS day
           FROM (@TWEETS@))
SELECT o.hashtag, count(*) AS n, count(DISTINCT (o.file, o.line_no)) AS tweets,
       count(DISTINCT t.tweet_id) AS ids, min(t.day) AS first_day, max(t.day) AS last_day
FROM o JOIN t USING (file, line_no)
GROUP BY o.hashtag
