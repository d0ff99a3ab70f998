-- The ten richest markets, each with its eleven most popular genres not already taken by a richer market.
WITH RECURSIVE homes AS (
  SELECT TRY_CAST(household_id AS BIGINT) AS hn, net_worth,
    CASE WHEN income IN ('A', 'B', 'C', 'D') THEN ascii(income) - 55
         WHEN regexp_full_match(income, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(income) AS INTEGER) END AS inc
  FROM (SELECT DISTINCT household_id, household_size, presence_children, net_worth, income FROM households)
  WHERE regexp_full_match(household_id, '[0-9]+')
), maxima AS (
  SELECT max(net_worth) AS mn,
    max(CASE WHEN income IN ('A', 'B', 'C', 'D') THEN ascii(income) - 55
             WHEN regexp_full_match(income, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(income) AS INTEGER) END) AS mi
  FROM households
), per AS (
  SELECT p.dma, avg(h.net_worth) AS avg_net_worth, avg(h.inc) AS avg_income
  FROM (SELECT DISTINCT household_id, dma FROM devices WHERE dma IS NOT NULL AND dma <> 'Unknown') p
  JOIN homes h ON p.household_id = h.hn GROUP BY p.dma
), scored AS (
  SELECT dma, avg_net_worth, avg_income, avg_net_worth / mn + avg_income / mi AS wealth_score
  FROM per, maxima WHERE mn IS NOT NULL AND mn <> 0 AND mi IS NOT NULL AND mi <> 0
),
wealth AS (
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY wealth_score DESC NULLS LAST, dma) AS INTEGER) AS rank FROM scored
) WHERE rank <= 10
),
views AS (SELECT DISTINCT device_id, prog_code FROM viewing),
genres AS (
  SELECT prog_code, genre FROM (
    SELECT prog_code, trim(unnest(string_split(genre, ','))) AS genre
    FROM (SELECT DISTINCT prog_code, title, genre FROM airings) WHERE genre IS NOT NULL
  ) WHERE genre <> ''
),
markets AS (
  SELECT a.device_id, b.dma
  FROM (SELECT DISTINCT device_id, household_id FROM devices WHERE household_id IS NOT NULL) a
  JOIN (SELECT DISTINCT household_id, dma FROM devices WHERE dma IS NOT NULL AND dma <> 'Unknown') b
    ON a.household_id = b.household_id
),
popularity AS (
SELECT m.dma, g.genre, count(*) AS popularity
FROM views v JOIN genres g ON v.prog_code = g.prog_code JOIN markets m ON v.device_id = m.device_id
GROUP BY m.dma, g.genre
),
ranked AS (
  SELECT dma, genre, row_number() OVER (PARTITION BY dma ORDER BY popularity DESC, genre) AS pos FROM popularity
),
alloc(rank, taken, genres) AS (
  SELECT 0, CAST([] AS VARCHAR[]), CAST([] AS VARCHAR[])
  UNION ALL
  SELECT w.rank, list_concat(a.taken, c.chosen), c.chosen
  FROM alloc a JOIN wealth w ON w.rank = a.rank + 1
  CROSS JOIN LATERAL (
    SELECT coalesce(list(r.genre ORDER BY r.pos), CAST([] AS VARCHAR[]))[1:11] AS chosen
    FROM ranked r WHERE r.dma = w.dma AND NOT list_contains(a.taken, r.genre)
  ) c
)
SELECT w.dma, w.wealth_score, a.genres, w.rank FROM wealth w JOIN alloc a ON w.rank = a.rank
