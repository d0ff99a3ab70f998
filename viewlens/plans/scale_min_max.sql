-- The six numeric profile columns rescaled to 0..1 over complete profiles.
WITH complete AS (
  SELECT * FROM profiles WHERE household_id IS NOT NULL AND household_size IS NOT NULL AND num_adults IS NOT NULL AND num_generations IS NOT NULL AND length_residence IS NOT NULL AND home_market_value IS NOT NULL AND net_worth IS NOT NULL AND marital_status IS NOT NULL AND race_code IS NOT NULL AND dwelling_type IS NOT NULL AND home_owner_status IS NOT NULL AND gender_individual IS NOT NULL AND education_highest IS NOT NULL
),
bounds AS (
  SELECT CAST(min(household_size) AS DOUBLE) AS lo_household_size, CAST(max(household_size) AS DOUBLE) AS hi_household_size,
    CAST(min(num_adults) AS DOUBLE) AS lo_num_adults, CAST(max(num_adults) AS DOUBLE) AS hi_num_adults,
    CAST(min(num_generations) AS DOUBLE) AS lo_num_generations, CAST(max(num_generations) AS DOUBLE) AS hi_num_generations,
    CAST(min(length_residence) AS DOUBLE) AS lo_length_residence, CAST(max(length_residence) AS DOUBLE) AS hi_length_residence,
    CAST(min(home_market_value) AS DOUBLE) AS lo_home_market_value, CAST(max(home_market_value) AS DOUBLE) AS hi_home_market_value,
    CAST(min(net_worth) AS DOUBLE) AS lo_net_worth, CAST(max(net_worth) AS DOUBLE) AS hi_net_worth
  FROM complete
)
SELECT p.household_id, CASE WHEN b.hi_household_size = b.lo_household_size THEN 0.5::DOUBLE ELSE (CAST(p.household_size AS DOUBLE) - b.lo_household_size) / (b.hi_household_size - b.lo_household_size) END AS household_size, CASE WHEN b.hi_num_adults = b.lo_num_adults THEN 0.5::DOUBLE ELSE (CAST(p.num_adults AS DOUBLE) - b.lo_num_adults) / (b.hi_num_adults - b.lo_num_adults) END AS num_adults, CASE WHEN b.hi_num_generations = b.lo_num_generations THEN 0.5::DOUBLE ELSE (CAST(p.num_generations AS DOUBLE) - b.lo_num_generations) / (b.hi_num_generations - b.lo_num_generations) END AS num_generations, CASE WHEN b.hi_length_residence = b.lo_length_residence THEN 0.5::DOUBLE ELSE (CAST(p.length_residence AS DOUBLE) - b.lo_length_residence) / (b.hi_length_residence - b.lo_length_residence) END AS length_residence, CASE WHEN b.hi_home_market_value = b.lo_home_market_value THEN 0.5::DOUBLE ELSE (CAST(p.home_market_value AS DOUBLE) - b.lo_home_market_value) / (b.hi_home_market_value - b.lo_home_market_value) END AS home_market_value, CASE WHEN b.hi_net_worth = b.lo_net_worth THEN 0.5::DOUBLE ELSE (CAST(p.net_worth AS DOUBLE) - b.lo_net_worth) / (b.hi_net_worth - b.lo_net_worth) END AS net_worth
FROM complete p CROSS JOIN bounds b
