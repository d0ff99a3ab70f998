-- Every household id text with its integer number and how many rows carry it.
SELECT household_id,
  CASE WHEN regexp_full_match(household_id, '[0-9]+') THEN TRY_CAST(household_id AS BIGINT) END AS household_number,
  count(*) AS rows
FROM households GROUP BY household_id
