-- Nearest of the six lowest-id centres for each complete profile.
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
),
features AS (
  SELECT p.household_id,
    [CASE WHEN b.hi_household_size = b.lo_household_size THEN 0.5::DOUBLE ELSE (CAST(p.household_size AS DOUBLE) - b.lo_household_size) / (b.hi_household_size - b.lo_household_size) END, CASE WHEN b.hi_num_adults = b.lo_num_adults THEN 0.5::DOUBLE ELSE (CAST(p.num_adults AS DOUBLE) - b.lo_num_adults) / (b.hi_num_adults - b.lo_num_adults) END, CASE WHEN b.hi_num_generations = b.lo_num_generations THEN 0.5::DOUBLE ELSE (CAST(p.num_generations AS DOUBLE) - b.lo_num_generations) / (b.hi_num_generations - b.lo_num_generations) END, CASE WHEN b.hi_length_residence = b.lo_length_residence THEN 0.5::DOUBLE ELSE (CAST(p.length_residence AS DOUBLE) - b.lo_length_residence) / (b.hi_length_residence - b.lo_length_residence) END, CASE WHEN b.hi_home_market_value = b.lo_home_market_value THEN 0.5::DOUBLE ELSE (CAST(p.home_market_value AS DOUBLE) - b.lo_home_market_value) / (b.hi_home_market_value - b.lo_home_market_value) END, CASE WHEN b.hi_net_worth = b.lo_net_worth THEN 0.5::DOUBLE ELSE (CAST(p.net_worth AS DOUBLE) - b.lo_net_worth) / (b.hi_net_worth - b.lo_net_worth) END]
    || list_transform(range(l_marital_status.labels), lambda i: CASE WHEN i = l_marital_status.label_index THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) || list_transform(range(l_race_code.labels), lambda i: CASE WHEN i = l_race_code.label_index THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) || list_transform(range(l_dwelling_type.labels), lambda i: CASE WHEN i = l_dwelling_type.label_index THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) || list_transform(range(l_home_owner_status.labels), lambda i: CASE WHEN i = l_home_owner_status.label_index THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) || list_transform(range(l_gender_individual.labels), lambda i: CASE WHEN i = l_gender_individual.label_index THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) || list_transform(range(l_education_highest.labels), lambda i: CASE WHEN i = l_education_highest.label_index THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS features
  FROM complete p CROSS JOIN bounds b
  JOIN labels_marital_status l_marital_status ON p.marital_status = l_marital_status.label
  JOIN labels_race_code l_race_code ON p.race_code = l_race_code.label
  JOIN labels_dwelling_type l_dwelling_type ON p.dwelling_type = l_dwelling_type.label
  JOIN labels_home_owner_status l_home_owner_status ON p.home_owner_status = l_home_owner_status.label
  JOIN labels_gender_individual l_gender_individual ON p.gender_individual = l_gender_individual.label
  JOIN labels_education_highest l_education_highest ON p.education_highest = l_education_highest.label
),
numbered AS (SELECT row_number() OVER () AS rid, household_id, features FROM features),
centres AS (
  SELECT CAST(row_number() OVER (ORDER BY household_id) - 1 AS INTEGER) AS cluster, centre FROM (
    SELECT household_id, min(features) AS centre FROM features GROUP BY household_id ORDER BY household_id LIMIT 6
  )
),
distances AS (
  SELECT n.rid, n.household_id, c.cluster,
    list_reduce(list_transform(range(1, len(n.features) + 1),
      lambda i: (n.features[i] - c.centre[i]) * (n.features[i] - c.centre[i])), lambda a, b: a + b) AS d
  FROM numbered n CROSS JOIN centres c
),
assigned AS (
  SELECT rid, household_id, cluster, CAST(sqrt(d) AS FLOAT) AS distance_from_centroid FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY round(d, 9), cluster) AS pick FROM distances
  ) WHERE pick = 1
)
SELECT household_id, cluster FROM assigned
