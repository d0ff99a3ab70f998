-- Seconds that devices spent on each station in every quarter of an hour.
WITH events AS (
  SELECT device_id, max(station_num) AS station_num,
    epoch(try_strptime(lpad(CAST(event_date AS VARCHAR), 8, '0') || lpad(CAST(event_time AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S'))::BIGINT AS t
  FROM viewing WHERE device_id IS NOT NULL GROUP BY device_id, t HAVING t IS NOT NULL
), stays AS (
  SELECT *, least(coalesce(lead(t) OVER (PARTITION BY device_id ORDER BY t), t + 14400), t + 14400) AS e FROM events
), cut AS (
  SELECT station_num, device_id, q * 900 AS q, least(e, q * 900 + 900) - greatest(t, q * 900) AS s
  FROM (SELECT *, unnest(range(t // 900, (e - 1) // 900 + 1)) AS q FROM stays WHERE station_num IS NOT NULL)
), summed AS (
  SELECT station_num, q, CAST(sum(s) AS BIGINT) AS seconds, count(DISTINCT device_id) AS devices FROM cut GROUP BY 1, 2
)
SELECT station_num, CAST(to_timestamp(q) AT TIME ZONE 'UTC' AS TIMESTAMP) AS quarter_start, seconds, devices,
  100.0 * seconds / CAST(sum(seconds) OVER (PARTITION BY q) AS DOUBLE) AS share
FROM summed
