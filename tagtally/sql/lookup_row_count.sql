-- Non-header lines of both lookups.
SELECT (SELECT count(*) FROM code_lines WHERE line_no <> 1)
     + (SELECT count(*) FROM alias_lines WHERE line_no <> 1) AS n
