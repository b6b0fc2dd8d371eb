-- Tweet lines filed under another dump day than their own.
SELECT dump_date, day, CAST(dump_date - day AS INTEGER) AS lag_days, count(*) AS n
FROM (@VALID@) WHERE dump_date <> day GROUP BY dump_date, day
