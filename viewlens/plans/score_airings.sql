-- Every distinct airing with its seven rule flags, the number met and whether it is malicious.
WITH a AS (SELECT DISTINCT prog_code, title, genre, air_date, air_time, duration FROM airings),
numbered AS (
  SELECT TRY_CAST(household_id AS BIGINT) AS hn, *,
    CASE WHEN income IN ('A', 'B', 'C', 'D') THEN ascii(income) - 55
         WHEN regexp_full_match(income, '[0-9]+') THEN TRY_CAST(income AS INTEGER) END AS income_numeric
  FROM (SELECT DISTINCT * FROM households) WHERE regexp_full_match(household_id, '[0-9]+')
),
device_rows AS (
  SELECT household_id, count(*) AS n FROM (SELECT DISTINCT device_id, dma, household_id, zipcode FROM devices)
  GROUP BY household_id
),
avg_income AS (
  SELECT avg(CASE WHEN income IN ('A', 'B', 'C', 'D') THEN ascii(income) - 55
                  WHEN regexp_full_match(income, '[0-9]+') THEN TRY_CAST(income AS INTEGER) END) AS v
  FROM (SELECT DISTINCT * FROM households)
),
flags AS (
  SELECT h.hn,
    bool_or(h.vehicle_make = '91') AS owner,
    bool_or(h.num_adults = 2 AND abs(h.age_individual - h.age_2) <= 6) AS pair,
    bool_or(c.n > 3 AND h.income_numeric < (SELECT v FROM avg_income)) AS poor
  FROM numbered h LEFT JOIN device_rows c ON h.hn = c.household_id GROUP BY h.hn
),
progs AS (
  SELECT v.prog_code, bool_or(f.owner) AS owner, bool_or(f.pair) AS pair, bool_or(f.poor) AS poor
  FROM viewing v JOIN devices d ON v.device_id = d.device_id JOIN flags f ON d.household_id = f.hn
  GROUP BY v.prog_code
),
times AS (
  SELECT prog_code,
    CASE WHEN regexp_full_match(air_date, '[0-9]{8}') AND regexp_full_match(air_time, '[0-9]{6}')
      AND CAST(substr(air_time, 1, 2) AS INT) < 24 AND CAST(substr(air_time, 3, 2) AS INT) < 60
      AND CAST(substr(air_time, 5, 2) AS INT) < 60
    THEN try_strptime(air_date || air_time, '%Y%m%d%H%M%S') END AS s, duration
  FROM a
),
friday AS (
  SELECT prog_code, coalesce(bool_or((day(s) = 13 AND dayofweek(s) = 5) OR
    (day(s) <> 13 AND day(s + to_minutes(CAST(trunc(duration) AS BIGINT))) = 13
     AND dayofweek(s + to_minutes(CAST(trunc(duration) AS BIGINT))) = 5)), false) AS f13
  FROM times GROUP BY prog_code
),
scored AS (
  SELECT a.*,
    CAST(a.duration AS DOUBLE) > (SELECT avg(CAST(duration AS DOUBLE)) FROM a) AS cond1,
    coalesce(p.owner, false) AS cond2,
    coalesce(p.pair, false) AS cond3,
    coalesce(f.f13, false) AS cond4,
    coalesce(p.poor, false) AS cond5,
    coalesce(len(list_intersect(list_transform(string_split(a.genre, ','), lambda x: trim(x)),
      ['Collectibles', 'Art', 'Snowmobile', 'Public affairs', 'Animated', 'Music'])) > 0, false) AS cond6,
    coalesce(len(list_distinct(list_filter(string_split(lower(a.title), ' '),
      lambda x: x IN ('better', 'girls', 'the', 'call')))) >= 2, false) AS cond7
  FROM a LEFT JOIN progs p ON a.prog_code = p.prog_code LEFT JOIN friday f ON a.prog_code = f.prog_code
)
SELECT *, num_true >= 4 AS is_malicious FROM (
  SELECT *, CAST(CAST(cond1 AS INT) + CAST(cond2 AS INT) + CAST(cond3 AS INT) + CAST(cond4 AS INT)
    + CAST(cond5 AS INT) + CAST(cond6 AS INT) + CAST(cond7 AS INT) AS INTEGER) AS num_true
  FROM scored
)
