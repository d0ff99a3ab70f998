-- Distinct devices and people per market, for devices of households with demographics.
WITH numbers AS (
  SELECT DISTINCT TRY_CAST(household_id AS BIGINT) AS hn FROM households
  WHERE regexp_full_match(household_id, '[0-9]+')
), counted AS (
  SELECT d.* FROM devices d WHERE d.dma IS NOT NULL AND d.household_id IN (SELECT hn FROM numbers)
), homes AS (
  SELECT TRY_CAST(household_id AS BIGINT) AS hn, household_size
  FROM (SELECT DISTINCT household_id, household_size, presence_children, net_worth, income FROM households)
  WHERE regexp_full_match(household_id, '[0-9]+')
), people AS (
  SELECT p.dma, CAST(sum(h.household_size) AS BIGINT) AS total_people
  FROM (SELECT DISTINCT household_id, dma FROM counted) p JOIN homes h ON p.household_id = h.hn
  GROUP BY p.dma
)
SELECT c.dma, c.device_count, p.total_people
FROM (SELECT dma, count(DISTINCT device_id) AS device_count FROM counted GROUP BY dma) c
LEFT JOIN people p ON c.dma = p.dma
