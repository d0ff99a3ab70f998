-- People reached by every title.
WITH sizes AS (
  SELECT TRY_CAST(household_id AS BIGINT) AS hn, max(household_size) AS size
  FROM households WHERE regexp_full_match(household_id, '[0-9]+') GROUP BY 1
), watched AS (
  SELECT DISTINCT s.hn, s.size, a.title
  FROM viewing v JOIN devices d ON v.device_id = d.device_id JOIN sizes s ON d.household_id = s.hn
  JOIN airings a ON a.prog_code = v.prog_code
  WHERE a.title IS NOT NULL
)
SELECT title, CAST(sum(size) AS BIGINT) AS total_viewers FROM watched GROUP BY title
