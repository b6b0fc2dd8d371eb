-- Hashtags with the counts of their likely misspellings, every pair compared.
WITH RECURSIVE
     counts AS MATERIALIZED (SELECT hashtag, count(*) AS n FROM (@OCCURRENCES@) GROUP BY hashtag),
     pairs AS (SELECT m.hashtag, t.hashtag AS meant, t.n AS meant_n, length(m.hashtag) AS a, length(t.hashtag) AS b
               FROM counts m JOIN counts t
                 ON t.n >= 100 * m.n AND length(m.hashtag) >= 6 AND length(t.hashtag) >= 6
                AND abs(length(m.hashtag) - length(t.hashtag)) <= 1),
     slips AS (SELECT DISTINCT hashtag, meant, meant_n
               FROM (SELECT *, unnest(range(0, greatest(a, b))) AS i FROM pairs)
               WHERE left(hashtag, i) = left(meant, i)
                 AND (a = b AND substr(hashtag, i + 2) = substr(meant, i + 2)
                   OR a < b AND substr(hashtag, i + 1) = substr(meant, i + 2)
                   OR a > b AND substr(hashtag, i + 2) = substr(meant, i + 1)
                   OR a = b AND substr(hashtag, i + 1, 1) = substr(meant, i + 2, 1) AND substr(hashtag, i + 2, 1) = substr(meant, i + 1, 1)
                            AND substr(hashtag, i + 3) = substr(meant, i + 3))),
     means AS MATERIALIZED (SELECT DISTINCT ON (hashtag) hashtag, meant FROM slips ORDER BY hashtag, meant_n DESC, meant),
     steps AS (SELECT hashtag, meant FROM means
               UNION ALL
               SELECT steps.hashtag, means.meant FROM steps JOIN means ON means.hashtag = steps.meant),
     roots AS (SELECT hashtag, meant FROM steps WHERE meant NOT IN (SELECT hashtag FROM means))
SELECT c.hashtag, c.n AS own_n, CAST(c.n + coalesce(sum(m.n), 0) AS BIGINT) AS n,
       coalesce(list(m.hashtag ORDER BY m.hashtag) FILTER (m.hashtag IS NOT NULL), []) AS misspellings
FROM counts c LEFT JOIN roots r ON r.meant = c.hashtag LEFT JOIN counts m ON m.hashtag = r.hashtag
WHERE c.hashtag NOT IN (SELECT hashtag FROM means)
GROUP BY c.hashtag, c.n
