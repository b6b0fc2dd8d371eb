-- Values stored in two or more lines.
SELECT value, count(*) AS copies, count(DISTINCT file) AS files,
       min(dump_date) AS first_dump_date, max(dump_date) AS last_dump_date
FROM tweet_lines GROUP BY value HAVING count(*) >= 2
