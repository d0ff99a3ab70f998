-- Five untrimmed genre tokens reaching the most people.
WITH sizes AS (
  SELECT TRY_CAST(household_id AS BIGINT) AS hn, max(household_size) AS size
  FROM households WHERE regexp_full_match(household_id, '[0-9]+') GROUP BY 1
), watched AS (
  SELECT DISTINCT s.hn, s.size, v.prog_code
  FROM viewing v JOIN devices d ON v.device_id = d.device_id JOIN sizes s ON d.household_id = s.hn
), tokens AS (
  SELECT DISTINCT prog_code, unnest(string_split(genre, ',')) AS genre FROM airings WHERE genre IS NOT NULL
), reach AS (
  SELECT genre, CAST(sum(size) AS BIGINT) AS total_people
  FROM (SELECT DISTINCT w.hn, w.size, t.genre FROM watched w JOIN tokens t ON w.prog_code = t.prog_code)
  GROUP BY genre
), ranked AS (
  SELECT genre, total_people,
    CAST(row_number() OVER (ORDER BY total_people DESC NULLS LAST, genre) AS INTEGER) AS rank
  FROM reach
)
SELECT genre, total_people, rank, CAST(sum(total_people) OVER () AS BIGINT) AS top_total
FROM ranked WHERE rank <= 5
