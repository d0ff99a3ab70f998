-- Distinct airings with wall-clock start and end, and whether the start could be read.
WITH a AS (SELECT DISTINCT prog_code, title, genre, air_date, air_time, duration FROM airings),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(air_date, '[0-9]{8}') AND regexp_full_match(air_time, '[0-9]{6}')
      AND CAST(substr(air_time, 1, 2) AS INT) < 24 AND CAST(substr(air_time, 3, 2) AS INT) < 60
      AND CAST(substr(air_time, 5, 2) AS INT) < 60
    THEN try_strptime(air_date || air_time, '%Y%m%d%H%M%S') END AS start_time
  FROM a
)
SELECT *, start_time + to_minutes(CAST(trunc(duration) AS BIGINT)) AS end_time, start_time IS NOT NULL AS valid
FROM t
