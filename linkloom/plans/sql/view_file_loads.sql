-- Per hourly file: distinct loads, first load, whole minutes after the hour ended, lines of the first load.
WITH per_load AS (SELECT file_hour, loaded_at, count(*) AS n FROM view_log GROUP BY 1, 2)
SELECT file_hour, CAST(count(*) AS BIGINT) AS loads, min(loaded_at) AS first_load,
       CAST(floor((epoch_us(min(loaded_at)) - epoch_us(file_hour) - 3600000000) / 60000000.0) AS BIGINT)
         AS delay_minutes,
       CAST(arg_min(n, loaded_at) AS BIGINT) AS lines
FROM per_load GROUP BY file_hour
