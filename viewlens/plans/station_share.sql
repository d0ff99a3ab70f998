-- Each station's household viewing events and percentage of all of them.
WITH events AS (
  SELECT * FROM station_views WHERE device_id IS NOT NULL AND event_date IS NOT NULL AND event_time IS NOT NULL
    AND station_num IS NOT NULL AND prog_code IS NOT NULL AND household_id IS NOT NULL
),
counts AS (SELECT station_num, count(*) AS views FROM events GROUP BY station_num)
SELECT station_num, views, CAST(views AS DOUBLE) * 100.0::DOUBLE / CAST((SELECT sum(views) FROM counts) AS DOUBLE) AS share FROM counts
