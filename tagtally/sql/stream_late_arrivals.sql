-- Per event day: tweets, tweets over an hour late, largest delay in whole seconds.
SELECT day, count(*) AS tweets, count(*) FILTER (WHERE delay_us > 3600000000) AS late,
       CAST(max(floor(delay_us / 1000000)) AS BIGINT) AS max_delay_s
FROM (SELECT day, epoch_us(arrived_at) - epoch_ms * 1000 AS delay_us FROM (@FIRST_ARRIVALS@) WHERE epoch_ms IS NOT NULL)
GROUP BY day
