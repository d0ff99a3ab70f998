-- Every income code with its strict and lenient reading.
SELECT income,
  CASE WHEN income IN ('A', 'B', 'C', 'D') THEN ascii(income) - 55
       WHEN regexp_full_match(income, '[0-9]+') THEN TRY_CAST(income AS INTEGER) END AS strict_income,
  CASE WHEN income IN ('A', 'B', 'C', 'D') THEN ascii(income) - 55
       WHEN regexp_full_match(income, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(income) AS INTEGER) END AS lenient_income
FROM (SELECT DISTINCT income FROM households)
