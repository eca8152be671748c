-- View-log rows the view totals skip, with the first reason that applies.
WITH f AS (SELECT file_hour, line, loaded_at, string_split(line, ' ') AS f FROM view_log)
SELECT file_hour, line, loaded_at,
       CASE WHEN len(f) < 3 THEN 'short' WHEN f[2] = '' THEN 'no_title' ELSE 'bad_views' END AS reason
FROM f
WHERE len(f) < 3 OR f[2] = '' OR NOT regexp_full_match(f[3], '[0-9]+')
