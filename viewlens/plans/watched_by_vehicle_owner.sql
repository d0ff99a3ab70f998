-- Programs watched on a device of a household with a row of vehicle make 91.
WITH owners AS (
  SELECT DISTINCT TRY_CAST(household_id AS BIGINT) AS hn FROM households
  WHERE regexp_full_match(household_id, '[0-9]+') AND vehicle_make = '91'
), watched AS (
  SELECT DISTINCT v.prog_code FROM viewing v JOIN devices d ON v.device_id = d.device_id
  JOIN owners o ON d.household_id = o.hn
)
SELECT p.prog_code, w.prog_code IS NOT NULL AS flag
FROM (SELECT DISTINCT prog_code FROM airings WHERE prog_code IS NOT NULL) p
LEFT JOIN watched w ON p.prog_code = w.prog_code
