-- Hashtag occurrences in feed texts, '#' always stripped.
SELECT tweet_id, arrived_at, CAST(pos AS INTEGER) AS pos,
       upper(replace(substr(m, strpos(m, '#') + 1), 'ß', 'SS')) AS hashtag
FROM (SELECT tweet_id, arrived_at, unnest(ms) AS m, unnest(range(1, len(ms) + 1)) AS pos
      FROM (SELECT tweet_id, arrived_at, regexp_extract_all(text, '@HASHTAG_RE@') AS ms
            FROM tweet_stream WHERE text IS NOT NULL))
