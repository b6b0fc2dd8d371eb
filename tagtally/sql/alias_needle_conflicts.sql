-- Needles shared by several aliases; the smallest key's nation wins.
SELECT needle, list_sort(list(key)) AS aliases, list_sort(list(DISTINCT country)) AS countries,
       arg_min(country, key) AS winner
FROM (@NEEDLES@) GROUP BY needle HAVING count(*) >= 2
