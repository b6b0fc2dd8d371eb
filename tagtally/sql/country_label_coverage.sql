-- Labelled share of the count lines.
WITH tags_in AS (SELECT hashtag AS tag, n FROM (@COUNT_LINES@))
SELECT count(*) AS lines, count(*) FILTER (WHERE country <> 'none') AS labelled,
       sum(n) AS n_total, coalesce(sum(n) FILTER (WHERE country <> 'none'), 0) AS n_labelled,
       (count(*) FILTER (WHERE country <> 'none')) / count(*) AS share_labelled
FROM (@LABELLED_TAGS@)
