-- Daily counts with the sum and mean of the trailing seven calendar days.
WITH d AS (SELECT day, count(*) AS n FROM (@VALID@) GROUP BY day)
SELECT a.day, a.n, sum(b.n) AS n_7d, sum(b.n) / 7.0 AS avg_7d
FROM d a JOIN d b ON b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.day, a.n
