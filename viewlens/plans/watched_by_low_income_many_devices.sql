-- Programs watched by a household with more than three device rows and income below the average.
WITH incomes AS (
  SELECT TRY_CAST(household_id AS BIGINT) AS hn,
    CASE WHEN income IN ('A', 'B', 'C', 'D') THEN ascii(income) - 55
         WHEN regexp_full_match(income, '[0-9]+') THEN TRY_CAST(income AS INTEGER) END AS income_numeric,
    regexp_full_match(household_id, '[0-9]+') AS numbered
  FROM (SELECT DISTINCT * FROM households)
), device_rows AS (
  SELECT household_id, count(*) AS n FROM (SELECT DISTINCT device_id, dma, household_id, zipcode FROM devices)
  GROUP BY household_id
), poor AS (
  SELECT DISTINCT i.hn FROM incomes i JOIN device_rows c ON i.hn = c.household_id
  WHERE i.numbered AND c.n > 3 AND i.income_numeric < (SELECT avg(income_numeric) FROM incomes)
), watched AS (
  SELECT DISTINCT v.prog_code FROM viewing v JOIN devices d ON v.device_id = d.device_id
  JOIN poor o ON d.household_id = o.hn
)
SELECT p.prog_code, w.prog_code IS NOT NULL AS flag
FROM (SELECT DISTINCT prog_code FROM airings WHERE prog_code IS NOT NULL) p
LEFT JOIN watched w ON p.prog_code = w.prog_code
