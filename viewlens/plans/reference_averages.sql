-- Whole-table thresholds of the rules and the wealth score.
SELECT
  (SELECT avg(CAST(duration AS DOUBLE)) FROM (SELECT DISTINCT * FROM airings)) AS avg_duration,
  (SELECT avg(CASE WHEN income IN ('A', 'B', 'C', 'D') THEN ascii(income) - 55
                   WHEN regexp_full_match(income, '[0-9]+') THEN TRY_CAST(income AS INTEGER) END)
   FROM (SELECT DISTINCT * FROM households)) AS avg_income,
  (SELECT max(net_worth) FROM households) AS max_net_worth,
  (SELECT max(CASE WHEN income IN ('A', 'B', 'C', 'D') THEN ascii(income) - 55
                   WHEN regexp_full_match(income, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(income) AS INTEGER) END)
   FROM households) AS max_income
