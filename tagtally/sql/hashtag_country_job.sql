-- Popular hashtags labelled with their probable nation.
WITH tags_in AS (SELECT hashtag AS tag, count(*) AS n FROM (@OCCURRENCES@) GROUP BY hashtag HAVING count(*) >= 50)
SELECT tag AS hashtag, country, n FROM (@LABELLED_TAGS@)
