-- Words at least twice as frequent in tweets about a nation as in all.
WITH lines AS (SELECT row_number() OVER () AS id, f[3] AS text FROM (SELECT string_split(rtrim(value, ';'), ';') AS f FROM supporter_lines) WHERE len(f) = 4),
     used AS (SELECT DISTINCT id, upper(replace(CASE WHEN left(m, 1) = ' ' THEN substr(m, 3) ELSE substr(m, 2) END, 'ß', 'SS')) AS tag
              FROM (SELECT id, unnest(regexp_extract_all(text, '@HASHTAG_RE@')) AS m FROM lines)),
     tags_in AS (SELECT DISTINCT tag FROM used),
     about AS (SELECT DISTINCT id, country FROM used JOIN (@LABELLED_TAGS@) USING (tag) WHERE country <> 'none'),
     words AS (SELECT DISTINCT id, w AS word FROM (SELECT id, unnest(regexp_split_to_array(lower(text), '[\t\n\x0B\f\r ]+')) AS w FROM lines) WHERE w <> '' AND NOT contains(w, '#')),
     per_country AS (SELECT country, count(*) AS c FROM about GROUP BY country),
     per_word AS (SELECT word, count(*) AS w FROM words GROUP BY word),
     per_both AS (SELECT country, word, count(*) AS tweets FROM about JOIN words USING (id) GROUP BY country, word),
     total AS (SELECT count(*) AS n FROM lines)
SELECT country, word, tweets, (tweets / c) / (w / n) AS lift
FROM per_both JOIN per_country USING (country) JOIN per_word USING (word), total WHERE tweets >= 5 AND tweets * n >= 2 * c * w
