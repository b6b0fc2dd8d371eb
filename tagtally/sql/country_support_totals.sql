-- Lines and summed counts per labelled nation.
WITH tags_in AS (SELECT hashtag AS tag, n FROM (@COUNT_LINES@))
SELECT country, count(*) AS tags, sum(n) AS n FROM (@LABELLED_TAGS@) GROUP BY country
