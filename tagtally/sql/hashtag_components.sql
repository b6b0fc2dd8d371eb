-- Connected components of popular hashtags linked by at least 5 shared tweet lines;
-- component = smallest member by bytes.
WITH RECURSIVE
  occ AS (@OCCURRENCES@),
  pop AS (SELECT hashtag FROM occ GROUP BY hashtag HAVING count(*) >= 50),
  lt AS (SELECT DISTINCT file, line_no, hashtag FROM occ WHERE hashtag IN (SELECT hashtag FROM pop)),
  e AS (SELECT a.hashtag AS a, b.hashtag AS b FROM lt a JOIN lt b USING (file, line_no)
        WHERE a.hashtag < b.hashtag GROUP BY 1, 2 HAVING count(*) >= 5),
  und AS (SELECT a AS src, b AS dst FROM e UNION ALL SELECT b, a FROM e),
  reach(node, other) AS (
    SELECT hashtag, hashtag FROM pop
    UNION
    SELECT r.node, u.dst FROM reach r JOIN und u ON u.src = r.other),
  comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS hashtag, component, count(*) OVER (PARTITION BY component) AS size FROM comp
