-- The rows of the four reports, one after the other.
WITH tags_in AS (SELECT hashtag AS tag, count(*) AS n FROM (@OCCURRENCES@) GROUP BY hashtag HAVING count(*) >= 50)
SELECT 'length' AS report, CAST(hi - 4 AS VARCHAR) || ' to ' || CAST(hi AS VARCHAR) AS key, NULL AS country, count(*) AS n
FROM (SELECT CAST(ceil(length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) / 5) AS BIGINT) * 5 AS hi FROM (@TWEETS@)) GROUP BY hi
UNION ALL SELECT 'time', strftime(day, '%d/%m/%Y'), NULL, count(*) FROM (@VALID@) GROUP BY day
UNION ALL SELECT 'hashtags', tag, NULL, n FROM tags_in
UNION ALL SELECT 'join', tag, country, n FROM (@LABELLED_TAGS@)
