-- First arrival instant at which each hashtag's running count reaches 50.
WITH per AS (SELECT hashtag, arrived_at, count(*) AS c FROM (@FEED_OCCURRENCES@) GROUP BY hashtag, arrived_at),
     run AS (SELECT hashtag, arrived_at,
                    sum(c) OVER (PARTITION BY hashtag ORDER BY arrived_at ROWS UNBOUNDED PRECEDING) AS running
             FROM per)
SELECT hashtag, arg_min(arrived_at, arrived_at) AS crossed_at, CAST(arg_min(running, arrived_at) AS BIGINT) AS n_at_cross
FROM run WHERE running >= 50 GROUP BY hashtag
