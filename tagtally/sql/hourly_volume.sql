-- Tweets per whole UTC hour.
SELECT make_timestamp(CAST(floor(epoch_ms / 3600000) AS BIGINT) * 3600000000) AT TIME ZONE 'UTC' AS hour_start, count(*) AS n
FROM (@VALID@) GROUP BY 1
