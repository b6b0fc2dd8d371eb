-- Count lines labelled: code, else alias, else 'none'.
WITH tags_in AS (SELECT hashtag AS tag, n FROM (@COUNT_LINES@))
SELECT tag AS hashtag, country, n FROM (@LABELLED_TAGS@)
