-- Tweets and share per (UTC day, device).
SELECT day, device, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM (@VALID@) GROUP BY day, device
