-- Five titles reaching the most people in households with children.
WITH sizes AS (
  SELECT TRY_CAST(household_id AS BIGINT) AS hn, max(household_size) AS size
  FROM households WHERE regexp_full_match(household_id, '[0-9]+') AND presence_children = 'Y' GROUP BY 1
), watched AS (
  SELECT DISTINCT s.hn, s.size, a.title
  FROM viewing v JOIN devices d ON v.device_id = d.device_id JOIN sizes s ON d.household_id = s.hn
  JOIN airings a ON a.prog_code = v.prog_code
  WHERE a.title IS NOT NULL
), ranked AS (
  SELECT title, CAST(sum(size) AS BIGINT) AS family_viewers,
    CAST(row_number() OVER (ORDER BY sum(size) DESC NULLS LAST, title) AS INTEGER) AS rank
  FROM watched GROUP BY title
)
SELECT title, family_viewers, rank, CAST(sum(family_viewers) OVER () AS BIGINT) AS top_total
FROM ranked WHERE rank <= 5
