-- Tweets with a valid epoch per calendar day in Asia/Kolkata.
SELECT day, strftime(day, '%d/%m/%Y') AS day_label, count(*) AS n
FROM (SELECT CAST((epoch_ms(epoch_ms) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Kolkata' AS DATE) AS day
      FROM (@VALID@))
GROUP BY day
