-- Distinct airings flagged when their duration is above the mean duration of distinct airings.
WITH a AS (SELECT DISTINCT prog_code, title, genre, air_date, air_time, duration FROM airings)
SELECT *, CAST(duration AS DOUBLE) > (SELECT avg(CAST(duration AS DOUBLE)) FROM a) AS longer_than_average FROM a
