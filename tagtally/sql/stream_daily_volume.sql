-- Distinct feed tweets per UTC day of the epoch.
SELECT day, strftime(day, '%d/%m/%Y') AS day_label, count(*) AS n
FROM (@FIRST_ARRIVALS@) WHERE epoch_ms IS NOT NULL GROUP BY day
