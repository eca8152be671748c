-- Summed views per raw title over all counted view-log lines.
WITH f AS (SELECT string_split(line, ' ') AS f FROM view_log)
SELECT f[2] AS title, CAST(sum(CAST(f[3] AS BIGINT)) AS BIGINT) AS pageview
FROM f
WHERE len(f) >= 3 AND f[2] <> '' AND regexp_full_match(f[3], '[0-9]+')
GROUP BY f[2]
