-- One-hot vector of each categorical value of each complete profile.
WITH complete AS (
  SELECT * FROM profiles WHERE household_id IS NOT NULL AND household_size IS NOT NULL AND num_adults IS NOT NULL AND num_generations IS NOT NULL AND length_residence IS NOT NULL AND home_market_value IS NOT NULL AND net_worth IS NOT NULL AND marital_status IS NOT NULL AND race_code IS NOT NULL AND dwelling_type IS NOT NULL AND home_owner_status IS NOT NULL AND gender_individual IS NOT NULL AND education_highest IS NOT NULL
),
labels_marital_status AS (
  SELECT label, frequency, CAST(row_number() OVER (ORDER BY frequency DESC, label) - 1 AS INTEGER) AS label_index,
    count(*) OVER () AS labels
  FROM (SELECT marital_status AS label, count(*) AS frequency FROM complete GROUP BY marital_status)
),
labels_race_code AS (
  SELECT label, frequency, CAST(row_number() OVER (ORDER BY frequency DESC, label) - 1 AS INTEGER) AS label_index,
    count(*) OVER () AS labels
  FROM (SELECT race_code AS label, count(*) AS frequency FROM complete GROUP BY race_code)
),
labels_dwelling_type AS (
  SELECT label, frequency, CAST(row_number() OVER (ORDER BY frequency DESC, label) - 1 AS INTEGER) AS label_index,
    count(*) OVER () AS labels
  FROM (SELECT dwelling_type AS label, count(*) AS frequency FROM complete GROUP BY dwelling_type)
),
labels_home_owner_status AS (
  SELECT label, frequency, CAST(row_number() OVER (ORDER BY frequency DESC, label) - 1 AS INTEGER) AS label_index,
    count(*) OVER () AS labels
  FROM (SELECT home_owner_status AS label, count(*) AS frequency FROM complete GROUP BY home_owner_status)
),
labels_gender_individual AS (
  SELECT label, frequency, CAST(row_number() OVER (ORDER BY frequency DESC, label) - 1 AS INTEGER) AS label_index,
    count(*) OVER () AS labels
  FROM (SELECT gender_individual AS label, count(*) AS frequency FROM complete GROUP BY gender_individual)
),
labels_education_highest AS (
  SELECT label, frequency, CAST(row_number() OVER (ORDER BY frequency DESC, label) - 1 AS INTEGER) AS label_index,
    count(*) OVER () AS labels
  FROM (SELECT education_highest AS label, count(*) AS frequency FROM complete GROUP BY education_highest)
)
SELECT p.household_id, 'marital_status' AS column_name, list_transform(range(l_marital_status.labels), lambda i: CASE WHEN i = l_marital_status.label_index THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS vector
FROM complete p JOIN labels_marital_status l_marital_status ON p.marital_status = l_marital_status.label
UNION ALL
SELECT p.household_id, 'race_code' AS column_name, list_transform(range(l_race_code.labels), lambda i: CASE WHEN i = l_race_code.label_index THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS vector
FROM complete p JOIN labels_race_code l_race_code ON p.race_code = l_race_code.label
UNION ALL
SELECT p.household_id, 'dwelling_type' AS column_name, list_transform(range(l_dwelling_type.labels), lambda i: CASE WHEN i = l_dwelling_type.label_index THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS vector
FROM complete p JOIN labels_dwelling_type l_dwelling_type ON p.dwelling_type = l_dwelling_type.label
UNION ALL
SELECT p.household_id, 'home_owner_status' AS column_name, list_transform(range(l_home_owner_status.labels), lambda i: CASE WHEN i = l_home_owner_status.label_index THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS vector
FROM complete p JOIN labels_home_owner_status l_home_owner_status ON p.home_owner_status = l_home_owner_status.label
UNION ALL
SELECT p.household_id, 'gender_individual' AS column_name, list_transform(range(l_gender_individual.labels), lambda i: CASE WHEN i = l_gender_individual.label_index THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS vector
FROM complete p JOIN labels_gender_individual l_gender_individual ON p.gender_individual = l_gender_individual.label
UNION ALL
SELECT p.household_id, 'education_highest' AS column_name, list_transform(range(l_education_highest.labels), lambda i: CASE WHEN i = l_education_highest.label_index THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS vector
FROM complete p JOIN labels_education_highest l_education_highest ON p.education_highest = l_education_highest.label
