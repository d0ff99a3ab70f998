-- Devices that tuned in to each broadcast while it was on air, and the people in their households.
WITH shown AS (
  SELECT DISTINCT prog_code, s AS start_time, s + to_minutes(CAST(trunc(duration) AS BIGINT)) AS end_time
  FROM (
    SELECT prog_code, duration,
      CASE WHEN regexp_full_match(air_date, '[0-9]{8}') AND regexp_full_match(air_time, '[0-9]{6}')
        AND CAST(substr(air_time, 1, 2) AS INT) < 24 AND CAST(substr(air_time, 3, 2) AS INT) < 60
        AND CAST(substr(air_time, 5, 2) AS INT) < 60
      THEN try_strptime(air_date || air_time, '%Y%m%d%H%M%S') END AS s
    FROM airings
  ) WHERE trunc(duration) > 0 AND s IS NOT NULL
), seen AS (
  SELECT DISTINCT device_id, prog_code,
    try_strptime(lpad(CAST(event_date AS VARCHAR), 8, '0') || lpad(CAST(event_time AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S') AS at
  FROM viewing WHERE device_id IS NOT NULL AND prog_code IS NOT NULL
), tuned AS (
  SELECT DISTINCT b.prog_code, b.start_time, b.end_time, v.device_id
  FROM shown b JOIN seen v ON v.prog_code = b.prog_code AND v.at >= b.start_time AND v.at < b.end_time
), sizes AS (
  SELECT TRY_CAST(household_id AS BIGINT) AS hn, max(household_size) AS size
  FROM households WHERE regexp_full_match(household_id, '[0-9]+') GROUP BY 1
), people AS (
  SELECT DISTINCT t.prog_code, t.start_time, t.end_time, s.hn, s.size
  FROM tuned t JOIN devices d ON d.device_id = t.device_id JOIN sizes s ON s.hn = d.household_id
)
SELECT b.*,
  (SELECT count(*) FROM tuned t WHERE t.prog_code = b.prog_code AND t.start_time = b.start_time AND t.end_time = b.end_time) AS devices,
  CAST(coalesce((SELECT sum(size) FROM people p
    WHERE p.prog_code = b.prog_code AND p.start_time = b.start_time AND p.end_time = b.end_time), 0) AS BIGINT) AS viewers
FROM shown b
