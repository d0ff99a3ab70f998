-- Reach among all households of the five top family titles.
WITH family_sizes AS (
  SELECT TRY_CAST(household_id AS BIGINT) AS hn, max(household_size) AS size
  FROM households WHERE regexp_full_match(household_id, '[0-9]+') AND presence_children = 'Y' GROUP BY 1
), all_sizes AS (
  SELECT TRY_CAST(household_id AS BIGINT) AS hn, max(household_size) AS size
  FROM households WHERE regexp_full_match(household_id, '[0-9]+') GROUP BY 1
), titled AS (
  SELECT DISTINCT d.household_id AS hn, a.title
  FROM viewing v JOIN devices d ON v.device_id = d.device_id JOIN airings a ON a.prog_code = v.prog_code
  WHERE a.title IS NOT NULL
), family AS (
  SELECT t.title, CAST(row_number() OVER (ORDER BY sum(s.size) DESC NULLS LAST, t.title) AS INTEGER) AS rank
  FROM titled t JOIN family_sizes s ON t.hn = s.hn GROUP BY t.title
), overall AS (
  SELECT t.title, CAST(sum(s.size) AS BIGINT) AS total_viewers_all_households
  FROM titled t JOIN all_sizes s ON t.hn = s.hn GROUP BY t.title
)
SELECT f.title, o.total_viewers_all_households, f.rank,
  CAST(sum(o.total_viewers_all_households) OVER () AS BIGINT) AS top_total
FROM family f LEFT JOIN overall o ON f.title = o.title WHERE f.rank <= 5
