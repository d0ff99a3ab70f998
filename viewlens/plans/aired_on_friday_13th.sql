-- Programs with an airing starting on a Friday the 13th, or starting on another day and ending on one.
WITH a AS (SELECT DISTINCT prog_code, title, genre, air_date, air_time, duration FROM airings),
t AS (
  SELECT prog_code, duration,
    CASE WHEN regexp_full_match(air_date, '[0-9]{8}') AND regexp_full_match(air_time, '[0-9]{6}')
      AND CAST(substr(air_time, 1, 2) AS INT) < 24 AND CAST(substr(air_time, 3, 2) AS INT) < 60
      AND CAST(substr(air_time, 5, 2) AS INT) < 60
    THEN try_strptime(air_date || air_time, '%Y%m%d%H%M%S') END AS s
  FROM a
), e AS (
  SELECT prog_code, s, s + to_minutes(CAST(trunc(duration) AS BIGINT)) AS e FROM t
)
SELECT prog_code, coalesce(bool_or(
    (day(s) = 13 AND dayofweek(s) = 5) OR (day(s) <> 13 AND day(e) = 13 AND dayofweek(e) = 5)), false) AS flag
FROM e GROUP BY prog_code
