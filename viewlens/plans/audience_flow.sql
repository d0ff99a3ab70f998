-- How often devices switch from one station to another within four hours.
WITH events AS (
  SELECT device_id, max(station_num) AS station_num,
    epoch(try_strptime(lpad(CAST(event_date AS VARCHAR), 8, '0') || lpad(CAST(event_time AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S'))::BIGINT AS t
  FROM viewing WHERE device_id IS NOT NULL GROUP BY device_id, t HAVING t IS NOT NULL
), moves AS (
  SELECT device_id, station_num AS from_station, lead(station_num) OVER w AS to_station, lead(t) OVER w - t AS gap
  FROM events WINDOW w AS (PARTITION BY device_id ORDER BY t)
), flows AS (
  SELECT from_station, to_station, count(*) AS switches, count(DISTINCT device_id) AS devices
  FROM moves WHERE gap <= 14400 AND from_station <> to_station GROUP BY 1, 2
)
SELECT *, 100.0 * switches / CAST(sum(switches) OVER (PARTITION BY from_station) AS DOUBLE) AS share FROM flows
