-- Profile rows with no missing value in any column.
SELECT * FROM profiles
WHERE household_id IS NOT NULL AND household_size IS NOT NULL AND num_adults IS NOT NULL
  AND num_generations IS NOT NULL AND length_residence IS NOT NULL AND home_market_value IS NOT NULL
  AND net_worth IS NOT NULL AND marital_status IS NOT NULL AND race_code IS NOT NULL AND dwelling_type IS NOT NULL
  AND home_owner_status IS NOT NULL AND gender_individual IS NOT NULL AND education_highest IS NOT NULL
