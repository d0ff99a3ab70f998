-- The schedule after a round trip through pipe-delimited text: empty text reads back as NULL.
SELECT nullif(prog_code, '') AS prog_code, nullif(title, '') AS title, nullif(genre, '') AS genre,
  nullif(air_date, '') AS air_date, nullif(air_time, '') AS air_time, duration
FROM airings
