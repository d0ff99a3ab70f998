-- The ten most watched stations over all messages.
WITH parsed AS (
  SELECT partition, "offset",
    nullif(f[1], '') AS device_id,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS event_date,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS event_time,
    CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS station_num,
    nullif(f[5], '') AS prog_code,
    CASE WHEN regexp_full_match(f[6], '[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS household_id
  FROM (SELECT partition, "offset", string_split(decode(value), ',') AS f FROM view_stream)
)
SELECT station_num, views, rank FROM (
  SELECT station_num, count(*) AS views,
    CAST(row_number() OVER (ORDER BY count(*) DESC, station_num ASC NULLS LAST) AS INTEGER) AS rank
  FROM parsed GROUP BY station_num
) WHERE rank <= 10
