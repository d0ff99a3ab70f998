-- The ten markets with the highest wealth score.
WITH homes AS (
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
)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY wealth_score DESC NULLS LAST, dma) AS INTEGER) AS rank FROM scored
) WHERE rank <= 10
