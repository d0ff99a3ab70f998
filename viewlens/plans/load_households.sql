-- Household rows with integer number and strict income, repeats collapsed.
SELECT household_id,
  CASE WHEN regexp_full_match(household_id, '[0-9]+') THEN TRY_CAST(household_id AS BIGINT) END AS household_number,
  household_size, num_adults, presence_children, age_individual, age_2, vehicle_make, net_worth, income,
  CASE WHEN income IN ('A', 'B', 'C', 'D') THEN ascii(income) - 55
       WHEN regexp_full_match(income, '[0-9]+') THEN TRY_CAST(income AS INTEGER) END AS income_numeric
FROM (SELECT DISTINCT household_id, household_size, num_adults, presence_children, age_individual, age_2,
  vehicle_make, net_worth, income FROM households)
