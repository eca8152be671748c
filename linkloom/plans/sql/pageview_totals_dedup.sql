-- Summed views per raw title, each (file_hour, line) counted once.
WITH d AS (SELECT DISTINCT file_hour, line FROM view_log),
     f AS (SELECT string_split(line, ' ') AS f FROM d)
SELECT f[2] AS title, CAST(sum(CAST(f[3] AS BIGINT)) AS BIGINT) AS pageview
FROM f
WHERE len(f) >= 3 AND f[2] <> '' AND regexp_full_match(f[3], '[0-9]+')
GROUP BY f[2]
