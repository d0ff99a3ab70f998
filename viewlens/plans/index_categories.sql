-- Labels of the categorical profile columns by falling frequency.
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
SELECT 'marital_status' AS column_name, label, frequency, label_index FROM labels_marital_status
UNION ALL
SELECT 'race_code' AS column_name, label, frequency, label_index FROM labels_race_code
UNION ALL
SELECT 'dwelling_type' AS column_name, label, frequency, label_index FROM labels_dwelling_type
UNION ALL
SELECT 'home_owner_status' AS column_name, label, frequency, label_index FROM labels_home_owner_status
UNION ALL
SELECT 'gender_individual' AS column_name, label, frequency, label_index FROM labels_gender_individual
UNION ALL
SELECT 'education_highest' AS column_name, label, frequency, label_index FROM labels_education_highest
