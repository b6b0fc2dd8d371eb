-- One row per tweet id: its first dump line, else its first arrival.
WITH dump AS (SELECT DISTINCT ON (id) id AS tweet_id, CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999 THEN ms END AS epoch_ms, text, device
              FROM (SELECT *, CASE WHEN regexp_full_match(tweet_id, '[0-9]+') THEN TRY_CAST(tweet_id AS BIGINT) END AS id,
                           CASE WHEN regexp_full_match(epoch_raw, '[+-]?[0-9]+') THEN TRY_CAST(epoch_raw AS BIGINT) END AS ms FROM (@TWEETS@))
              WHERE id IS NOT NULL ORDER BY id, dump_date, file, line_no),
     arrived AS (SELECT * FROM (@FIRST_ARRIVALS@))
SELECT tweet_id, epoch_ms, text, device, CAST(DATE '1970-01-01' + CAST(floor(epoch_ms / 86400000) AS INTEGER) AS DATE) AS day, in_dump, in_feed
FROM (SELECT d.*, true AS in_dump, d.tweet_id IN (SELECT tweet_id FROM arrived) AS in_feed FROM dump d
      UNION ALL SELECT tweet_id, epoch_ms, text, device, false, true FROM arrived WHERE tweet_id NOT IN (SELECT tweet_id FROM dump))
