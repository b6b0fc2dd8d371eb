-- Hashtags without a nation that stand beside one nation's hashtags.
WITH lines AS (SELECT row_number() OVER () AS id, f[3] AS text FROM (SELECT string_split(rtrim(value, ';'), ';') AS f FROM supporter_lines) WHERE len(f) = 4),
     used AS (SELECT DISTINCT id, upper(replace(CASE WHEN left(m, 1) = ' ' THEN substr(m, 3) ELSE substr(m, 2) END, 'ß', 'SS')) AS tag
              FROM (SELECT id, unnest(regexp_extract_all(text, '@HASHTAG_RE@')) AS m FROM lines)),
     tags_in AS (SELECT DISTINCT tag FROM used),
     labelled AS MATERIALIZED (SELECT tag, country FROM (@LABELLED_TAGS@)),
     about AS (SELECT DISTINCT id, country FROM used JOIN labelled USING (tag) WHERE country <> 'none'),
     unknown AS (SELECT id, tag FROM used JOIN labelled USING (tag) WHERE country = 'none'),
     beside AS (SELECT tag, count(*) AS tweets FROM unknown WHERE id IN (SELECT id FROM about) GROUP BY tag),
     naming AS (SELECT tag, country, count(*) AS agreeing FROM unknown JOIN about USING (id) GROUP BY tag, country),
     found AS (SELECT tag AS alias, country, tweets, agreeing FROM beside JOIN naming n USING (tag)
               WHERE tweets >= 5 AND 2 * agreeing > tweets
                 AND NOT EXISTS (SELECT 1 FROM naming o WHERE o.tag = n.tag AND o.country <> n.country AND o.agreeing >= n.agreeing))
SELECT alias, found.country, tweets, agreeing,
       count(*) FILTER (l.tag <> alias AND l.country <> found.country AND contains(l.tag, substr(alias, 1, 6))) AS side_hits
FROM found, labelled l GROUP BY ALL
