-- Labelled hashtag occurrences and lines per (UTC day, nation).
WITH tags_in AS (SELECT DISTINCT hashtag AS tag FROM (@OCCURRENCES@)),
     lab AS (SELECT tag AS hashtag, country FROM (@LABELLED_TAGS@) WHERE country <> 'none')
SELECT v.day, lab.country, count(*) AS n, count(DISTINCT (o.file, o.line_no)) AS tweets
FROM (@OCCURRENCES@) o JOIN lab USING (hashtag) JOIN (@VALID@) v USING (file, line_no)
GROUP BY v.day, lab.country
