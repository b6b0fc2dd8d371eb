-- Count lines with the nation whose code equals the trimmed three-character tag.
SELECT c.file, c.line_no, c.hashtag, c.n, k.country AS code_country
FROM (SELECT *, regexp_replace(hashtag, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS t FROM (@COUNT_LINES@)) c
LEFT JOIN (SELECT key, country FROM (@LOOKUPS@) WHERE lookup = 'code') k
  ON length(c.t) = 3 AND c.t = k.key
