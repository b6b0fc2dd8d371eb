-- Ten most used hashtags per UTC day, ties sharing a rank.
SELECT day, CAST(rank AS INTEGER) AS rank, hashtag, n FROM (
  SELECT day, hashtag, n, rank() OVER (PARTITION BY day ORDER BY n DESC) AS rank FROM (
    SELECT v.day, o.hashtag, count(*) AS n
    FROM (@OCCURRENCES@) o JOIN (@VALID@) v USING (file, line_no)
    GROUP BY v.day, o.hashtag))
WHERE rank <= 10
