-- Hashtag totals with the number and last of the dump dates using them.
SELECT o.hashtag, count(*) AS n, count(DISTINCT t.dump_date) AS dump_days, max(t.dump_date) AS last_dump_date
FROM (@OCCURRENCES@) o JOIN (SELECT file, line_no, dump_date FROM tweet_lines) t USING (file, line_no)
GROUP BY o.hashtag
