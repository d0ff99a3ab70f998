-- Row count and non-missing count of every column of the seven inputs.
SELECT 'airings' AS table_name, 'prog_code' AS column_name, count(*) AS row_count, count("prog_code") AS non_null FROM airings
UNION ALL
SELECT 'airings' AS table_name, 'title' AS column_name, count(*) AS row_count, count("title") AS non_null FROM airings
UNION ALL
SELECT 'airings' AS table_name, 'genre' AS column_name, count(*) AS row_count, count("genre") AS non_null FROM airings
UNION ALL
SELECT 'airings' AS table_name, 'air_date' AS column_name, count(*) AS row_count, count("air_date") AS non_null FROM airings
UNION ALL
SELECT 'airings' AS table_name, 'air_time' AS column_name, count(*) AS row_count, count("air_time") AS non_null FROM airings
UNION ALL
SELECT 'airings' AS table_name, 'duration' AS column_name, count(*) AS row_count, count("duration") AS non_null FROM airings
UNION ALL
SELECT 'households' AS table_name, 'household_id' AS column_name, count(*) AS row_count, count("household_id") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'household_size' AS column_name, count(*) AS row_count, count("household_size") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'num_adults' AS column_name, count(*) AS row_count, count("num_adults") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'num_generations' AS column_name, count(*) AS row_count, count("num_generations") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'adult_range' AS column_name, count(*) AS row_count, count("adult_range") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'marital_status' AS column_name, count(*) AS row_count, count("marital_status") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'race_code' AS column_name, count(*) AS row_count, count("race_code") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'presence_children' AS column_name, count(*) AS row_count, count("presence_children") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'num_children' AS column_name, count(*) AS row_count, count("num_children") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'age_children' AS column_name, count(*) AS row_count, count("age_children") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'age_range_children' AS column_name, count(*) AS row_count, count("age_range_children") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'dwelling_type' AS column_name, count(*) AS row_count, count("dwelling_type") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'home_owner_status' AS column_name, count(*) AS row_count, count("home_owner_status") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'length_residence' AS column_name, count(*) AS row_count, count("length_residence") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'home_market_value' AS column_name, count(*) AS row_count, count("home_market_value") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'num_vehicles' AS column_name, count(*) AS row_count, count("num_vehicles") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'vehicle_make' AS column_name, count(*) AS row_count, count("vehicle_make") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'vehicle_model' AS column_name, count(*) AS row_count, count("vehicle_model") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'vehicle_year' AS column_name, count(*) AS row_count, count("vehicle_year") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'net_worth' AS column_name, count(*) AS row_count, count("net_worth") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'income' AS column_name, count(*) AS row_count, count("income") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'gender_individual' AS column_name, count(*) AS row_count, count("gender_individual") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'age_individual' AS column_name, count(*) AS row_count, count("age_individual") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'education_highest' AS column_name, count(*) AS row_count, count("education_highest") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'occupation_highest' AS column_name, count(*) AS row_count, count("occupation_highest") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'education_1' AS column_name, count(*) AS row_count, count("education_1") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'occupation_1' AS column_name, count(*) AS row_count, count("occupation_1") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'age_2' AS column_name, count(*) AS row_count, count("age_2") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'education_2' AS column_name, count(*) AS row_count, count("education_2") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'occupation_2' AS column_name, count(*) AS row_count, count("occupation_2") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'age_3' AS column_name, count(*) AS row_count, count("age_3") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'education_3' AS column_name, count(*) AS row_count, count("education_3") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'occupation_3' AS column_name, count(*) AS row_count, count("occupation_3") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'age_4' AS column_name, count(*) AS row_count, count("age_4") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'education_4' AS column_name, count(*) AS row_count, count("education_4") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'occupation_4' AS column_name, count(*) AS row_count, count("occupation_4") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'age_5' AS column_name, count(*) AS row_count, count("age_5") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'education_5' AS column_name, count(*) AS row_count, count("education_5") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'occupation_5' AS column_name, count(*) AS row_count, count("occupation_5") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'polit_party_regist' AS column_name, count(*) AS row_count, count("polit_party_regist") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'polit_party_input' AS column_name, count(*) AS row_count, count("polit_party_input") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'household_clusters' AS column_name, count(*) AS row_count, count("household_clusters") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'insurance_groups' AS column_name, count(*) AS row_count, count("insurance_groups") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'financial_groups' AS column_name, count(*) AS row_count, count("financial_groups") AS non_null FROM households
UNION ALL
SELECT 'households' AS table_name, 'green_living' AS column_name, count(*) AS row_count, count("green_living") AS non_null FROM households
UNION ALL
SELECT 'devices' AS table_name, 'device_id' AS column_name, count(*) AS row_count, count("device_id") AS non_null FROM devices
UNION ALL
SELECT 'devices' AS table_name, 'dma' AS column_name, count(*) AS row_count, count("dma") AS non_null FROM devices
UNION ALL
SELECT 'devices' AS table_name, 'dma_code' AS column_name, count(*) AS row_count, count("dma_code") AS non_null FROM devices
UNION ALL
SELECT 'devices' AS table_name, 'household_id' AS column_name, count(*) AS row_count, count("household_id") AS non_null FROM devices
UNION ALL
SELECT 'devices' AS table_name, 'zipcode' AS column_name, count(*) AS row_count, count("zipcode") AS non_null FROM devices
UNION ALL
SELECT 'viewing' AS table_name, 'mso_code' AS column_name, count(*) AS row_count, count("mso_code") AS non_null FROM viewing
UNION ALL
SELECT 'viewing' AS table_name, 'device_id' AS column_name, count(*) AS row_count, count("device_id") AS non_null FROM viewing
UNION ALL
SELECT 'viewing' AS table_name, 'event_date' AS column_name, count(*) AS row_count, count("event_date") AS non_null FROM viewing
UNION ALL
SELECT 'viewing' AS table_name, 'event_time' AS column_name, count(*) AS row_count, count("event_time") AS non_null FROM viewing
UNION ALL
SELECT 'viewing' AS table_name, 'station_num' AS column_name, count(*) AS row_count, count("station_num") AS non_null FROM viewing
UNION ALL
SELECT 'viewing' AS table_name, 'prog_code' AS column_name, count(*) AS row_count, count("prog_code") AS non_null FROM viewing
UNION ALL
SELECT 'profiles' AS table_name, 'household_id' AS column_name, count(*) AS row_count, count("household_id") AS non_null FROM profiles
UNION ALL
SELECT 'profiles' AS table_name, 'household_size' AS column_name, count(*) AS row_count, count("household_size") AS non_null FROM profiles
UNION ALL
SELECT 'profiles' AS table_name, 'num_adults' AS column_name, count(*) AS row_count, count("num_adults") AS non_null FROM profiles
UNION ALL
SELECT 'profiles' AS table_name, 'num_generations' AS column_name, count(*) AS row_count, count("num_generations") AS non_null FROM profiles
UNION ALL
SELECT 'profiles' AS table_name, 'length_residence' AS column_name, count(*) AS row_count, count("length_residence") AS non_null FROM profiles
UNION ALL
SELECT 'profiles' AS table_name, 'home_market_value' AS column_name, count(*) AS row_count, count("home_market_value") AS non_null FROM profiles
UNION ALL
SELECT 'profiles' AS table_name, 'net_worth' AS column_name, count(*) AS row_count, count("net_worth") AS non_null FROM profiles
UNION ALL
SELECT 'profiles' AS table_name, 'marital_status' AS column_name, count(*) AS row_count, count("marital_status") AS non_null FROM profiles
UNION ALL
SELECT 'profiles' AS table_name, 'race_code' AS column_name, count(*) AS row_count, count("race_code") AS non_null FROM profiles
UNION ALL
SELECT 'profiles' AS table_name, 'dwelling_type' AS column_name, count(*) AS row_count, count("dwelling_type") AS non_null FROM profiles
UNION ALL
SELECT 'profiles' AS table_name, 'home_owner_status' AS column_name, count(*) AS row_count, count("home_owner_status") AS non_null FROM profiles
UNION ALL
SELECT 'profiles' AS table_name, 'gender_individual' AS column_name, count(*) AS row_count, count("gender_individual") AS non_null FROM profiles
UNION ALL
SELECT 'profiles' AS table_name, 'education_highest' AS column_name, count(*) AS row_count, count("education_highest") AS non_null FROM profiles
UNION ALL
SELECT 'station_views' AS table_name, 'device_id' AS column_name, count(*) AS row_count, count("device_id") AS non_null FROM station_views
UNION ALL
SELECT 'station_views' AS table_name, 'event_date' AS column_name, count(*) AS row_count, count("event_date") AS non_null FROM station_views
UNION ALL
SELECT 'station_views' AS table_name, 'event_time' AS column_name, count(*) AS row_count, count("event_time") AS non_null FROM station_views
UNION ALL
SELECT 'station_views' AS table_name, 'station_num' AS column_name, count(*) AS row_count, count("station_num") AS non_null FROM station_views
UNION ALL
SELECT 'station_views' AS table_name, 'prog_code' AS column_name, count(*) AS row_count, count("prog_code") AS non_null FROM station_views
UNION ALL
SELECT 'station_views' AS table_name, 'household_id' AS column_name, count(*) AS row_count, count("household_id") AS non_null FROM station_views
UNION ALL
SELECT 'view_stream' AS table_name, 'key' AS column_name, count(*) AS row_count, count("key") AS non_null FROM view_stream
UNION ALL
SELECT 'view_stream' AS table_name, 'value' AS column_name, count(*) AS row_count, count("value") AS non_null FROM view_stream
UNION ALL
SELECT 'view_stream' AS table_name, 'topic' AS column_name, count(*) AS row_count, count("topic") AS non_null FROM view_stream
UNION ALL
SELECT 'view_stream' AS table_name, 'partition' AS column_name, count(*) AS row_count, count("partition") AS non_null FROM view_stream
UNION ALL
SELECT 'view_stream' AS table_name, 'offset' AS column_name, count(*) AS row_count, count("offset") AS non_null FROM view_stream
UNION ALL
SELECT 'view_stream' AS table_name, 'timestamp' AS column_name, count(*) AS row_count, count("timestamp") AS non_null FROM view_stream
UNION ALL
SELECT 'view_stream' AS table_name, 'timestampType' AS column_name, count(*) AS row_count, count("timestampType") AS non_null FROM view_stream
