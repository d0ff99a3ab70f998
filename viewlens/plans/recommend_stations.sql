-- For every household, the seven unwatched stations that are most like those that it watched.
WITH watched AS (
  SELECT DISTINCT household_id, station_num FROM station_views
  WHERE device_id IS NOT NULL AND event_date IS NOT NULL AND event_time IS NOT NULL
    AND station_num IS NOT NULL AND prog_code IS NOT NULL AND household_id IS NOT NULL
), homes AS (
  SELECT station_num, count(*) AS n FROM watched GROUP BY 1
), shared AS (
  SELECT a.station_num AS a, b.station_num AS b, count(*) AS n
  FROM watched a JOIN watched b ON a.household_id = b.household_id AND a.station_num <> b.station_num GROUP BY 1, 2
), alike AS (
  SELECT a, b, shared.n / sqrt(CAST(x.n AS DOUBLE) * y.n) AS likeness
  FROM shared JOIN homes x ON a = x.station_num JOIN homes y ON b = y.station_num
), scores AS (
  SELECT household_id, b AS station_num, round(sum(likeness), 9) AS score
  FROM watched JOIN alike ON station_num = a GROUP BY 1, 2
), unwatched AS (
  SELECT * FROM scores ANTI JOIN watched USING (household_id, station_num)
)
SELECT household_id,
  CAST(row_number() OVER (PARTITION BY household_id ORDER BY score DESC, station_num) AS INTEGER) AS rank, station_num, score
FROM unwatched QUALIFY rank <= 7
