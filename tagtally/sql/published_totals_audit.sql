-- Published totals against a recount, for tags published or used 50 times.
WITH published AS (SELECT regexp_replace(hashtag, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS hashtag, sum(n) AS published
                   FROM (@COUNT_LINES@) GROUP BY 1),
     recount AS (SELECT hashtag, count(*) AS c FROM (@OCCURRENCES@) GROUP BY hashtag)
SELECT hashtag, published, coalesce(c, 0) AS recount,
       CASE WHEN published IS NULL THEN 'missing' WHEN coalesce(c, 0) < 50 THEN 'surplus' WHEN c = published THEN 'same' ELSE 'changed' END AS status
FROM published FULL JOIN recount USING (hashtag) WHERE published IS NOT NULL OR c >= 50
