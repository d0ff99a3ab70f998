-- Watched programs with their market, household and schedule entry; every matching combination.
WITH views AS (SELECT DISTINCT device_id, prog_code FROM viewing),
devs AS (SELECT DISTINCT device_id, dma, household_id FROM devices),
homes AS (
  SELECT *, CASE WHEN regexp_full_match(household_id, '[0-9]+') THEN TRY_CAST(household_id AS BIGINT) END
    AS household_number
  FROM (SELECT DISTINCT household_id, household_size, presence_children, net_worth, income FROM households)
),
progs AS (SELECT DISTINCT prog_code, title, genre FROM airings)
SELECT v.device_id, v.prog_code, d.dma, h.household_id, h.household_number, h.household_size,
  h.presence_children, p.title, p.genre
FROM views v JOIN devs d ON v.device_id = d.device_id
JOIN homes h ON d.household_id = h.household_number
JOIN progs p ON v.prog_code = p.prog_code
