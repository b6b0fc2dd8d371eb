-- Lines and distinct files per validation outcome.
SELECT reason, count(*) AS lines, count(DISTINCT file) AS files
FROM (SELECT file,
             CASE WHEN len(f) <> 4 THEN 'fields'
                  WHEN NOT coalesce(regexp_full_match(f[1], '[+-]?[0-9]+')
                                    AND TRY_CAST(f[1] AS BIGINT) BETWEEN -62135596800000 AND 253402300799999, false)
                  THEN 'epoch' ELSE 'ok' END AS reason
      FROM (SELECT file, string_split(rtrim(value, ';'), ';') AS f FROM tweet_lines))
GROUP BY reason
