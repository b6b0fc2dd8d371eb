-- Distinct feed tweets per UTC event hour and device.
SELECT make_timestamp(CAST(floor(epoch_ms / 3600000) AS BIGINT) * 3600000000) AT TIME ZONE 'UTC' AS hour_start, device, count(*) AS n
FROM (@FIRST_ARRIVALS@) WHERE epoch_ms IS NOT NULL GROUP BY 1, 2
