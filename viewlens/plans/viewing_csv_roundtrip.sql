-- Viewing after a round trip through comma CSV with a header: empty text reads back as NULL.
SELECT nullif(mso_code, '') AS mso_code, nullif(device_id, '') AS device_id, event_date, event_time,
  nullif(station_num, '') AS station_num, nullif(prog_code, '') AS prog_code
FROM viewing
