-- Tweets per (UTC day, length band).
SELECT day, CAST(hi - 4 AS VARCHAR) || ' to ' || CAST(hi AS VARCHAR) AS bucket, hi - 4 AS bucket_lo, hi AS bucket_hi, count(*) AS n
FROM (SELECT day, CAST(ceil(length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) / 5) AS BIGINT) * 5 AS hi
      FROM (@VALID@))
GROUP BY day, hi
