-- UTF-16 length and five-unit band of every tweet.
SELECT file, line_no, text_len, hi - 4 AS bucket_lo, hi AS bucket_hi,
       CAST(hi - 4 AS VARCHAR) || ' to ' || CAST(hi AS VARCHAR) AS bucket
FROM (SELECT file, line_no, text_len, CAST(ceil(text_len / 5) AS BIGINT) * 5 AS hi
      FROM (SELECT file, line_no,
                   CAST(length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS BIGINT) AS text_len
            FROM (@TWEETS@)))
