-- Tweets recovered from lines with a ';' in the text or without a device.
SELECT file, line_no, epoch_ms, tweet_id, text, device,
       CAST(DATE '1970-01-01' + CAST(floor(epoch_ms / 86400000) AS INTEGER) AS DATE) AS day, repair
FROM (SELECT file, line_no, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS epoch_ms, f[2] AS tweet_id,
             CASE WHEN len(f) > 4 THEN array_to_string(f[3:len(f) - 1], ';') ELSE f[3] END AS text,
             CASE WHEN len(f) > 4 THEN f[len(f)] END AS device,
             CASE WHEN len(f) > 4 THEN 'text' WHEN len(f) = 3 AND ends_with(value, ';') THEN 'device' END AS repair
      FROM (SELECT *, string_split(rtrim(value, ';'), ';') AS f FROM tweet_lines))
WHERE repair IS NOT NULL AND regexp_full_match(tweet_id, '[0-9]+') AND epoch_ms BETWEEN -62135596800000 AND 253402300799999
