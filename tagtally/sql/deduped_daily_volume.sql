-- Distinct tweet ids and lines per UTC day.
SELECT day, strftime(day, '%d/%m/%Y') AS day_label, count(DISTINCT tweet_id) AS tweets, count(*) AS lines
FROM (@VALID@) GROUP BY day
