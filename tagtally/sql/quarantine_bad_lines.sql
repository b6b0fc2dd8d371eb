-- Rejected dump lines with reason and field count.
SELECT file, line_no, value, reason, CAST(len(f) AS INTEGER) AS fields
FROM (SELECT file, line_no, value, f,
             CASE WHEN len(f) <> 4 THEN 'fields'
                  WHEN NOT coalesce(regexp_full_match(f[1], '[+-]?[0-9]+')
                                    AND TRY_CAST(f[1] AS BIGINT) BETWEEN -62135596800000 AND 253402300799999, false)
                  THEN 'epoch' ELSE 'ok' END AS reason
      FROM (SELECT file, line_no, value, string_split(rtrim(value, ';'), ';') AS f FROM tweet_lines))
WHERE reason <> 'ok'
