-- Tweet lines naming two different nations, per pair.
WITH tags_in AS (SELECT DISTINCT hashtag AS tag FROM (@OCCURRENCES@)),
     lab AS (SELECT tag AS hashtag, country FROM (@LABELLED_TAGS@) WHERE country <> 'none'),
     lc AS (SELECT DISTINCT o.file, o.line_no, lab.country FROM (@OCCURRENCES@) o JOIN lab USING (hashtag))
SELECT a.country AS country_a, b.country AS country_b, count(*) AS tweets
FROM lc a JOIN lc b ON a.file = b.file AND a.line_no = b.line_no AND a.country < b.country
GROUP BY 1, 2
