-- Matches between two nations, from hashtags made of both names.
WITH names AS (SELECT key, arg_min(country, CASE lookup WHEN 'code' THEN 0 ELSE 1 END) AS country
               FROM (@LOOKUPS@) WHERE (lookup = 'alias' AND key <> '') OR (lookup = 'code' AND length(key) = 3)
               GROUP BY key),
     readings AS (SELECT l.key || s.sep || r.key AS hashtag, length(l.key) AS size, s.sep, l.country AS one, r.country AS other
                  FROM names l, names r, (VALUES ('VS'), ('V')) s(sep) WHERE l.country <> r.country),
     named AS (SELECT DISTINCT ON (hashtag) hashtag, least(one, other) AS country_a, greatest(one, other) AS country_b
               FROM readings ORDER BY hashtag, size, sep DESC),
     -- Repeated lines each count, so that lines are told apart by number.
     numbered AS (SELECT row_number() OVER () AS row, *, CASE WHEN regexp_full_match(epoch_raw, '[+-]?[0-9]+') THEN TRY_CAST(epoch_raw AS BIGINT) END AS ms
                  FROM (@TWEETS@) WHERE contains(text, '#')),
     tags AS (SELECT row, CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999
                               THEN CAST(DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) AS DATE) END AS day,
                     unnest(regexp_extract_all(text, '@HASHTAG_RE@')) AS m
              FROM numbered),
     found AS (SELECT country_a, country_b, hashtag, row, day
               FROM (SELECT row, day, upper(replace(CASE WHEN left(m, 1) = ' ' THEN substr(m, 3) ELSE substr(m, 2) END, 'ß', 'SS')) AS hashtag FROM tags)
               JOIN named USING (hashtag)),
     peaks AS (SELECT DISTINCT ON (country_a, country_b) country_a, country_b, day
               FROM (SELECT country_a, country_b, day, count(DISTINCT row) AS tweets FROM found WHERE day IS NOT NULL GROUP BY ALL)
               ORDER BY country_a, country_b, tweets DESC, day)
SELECT country_a, country_b, count(DISTINCT hashtag) AS hashtags, count(*) AS n, count(DISTINCT row) AS tweets, any_value(peaks.day) AS peak_day
FROM found LEFT JOIN peaks USING (country_a, country_b)
GROUP BY country_a, country_b
