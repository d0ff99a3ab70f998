-- Programs watched in a household of exactly two adults whose first two ages differ by at most six years.
WITH pairs AS (
  SELECT DISTINCT TRY_CAST(household_id AS BIGINT) AS hn FROM households
  WHERE regexp_full_match(household_id, '[0-9]+') AND num_adults = 2 AND abs(age_individual - age_2) <= 6
), watched AS (
  SELECT DISTINCT v.prog_code FROM viewing v JOIN devices d ON v.device_id = d.device_id
  JOIN pairs o ON d.household_id = o.hn
)
SELECT p.prog_code, w.prog_code IS NOT NULL AS flag
FROM (SELECT DISTINCT prog_code FROM airings WHERE prog_code IS NOT NULL) p
LEFT JOIN watched w ON p.prog_code = w.prog_code
