-- Messages that cannot be read cleanly, with the first reason that applies.
WITH r AS (
  SELECT partition, "offset", decode(value) AS value_text, strlen(decode(value)) <> length(decode(value)) AS wide,
    string_split(decode(value), ',') AS f
  FROM view_stream
), classified AS (
  SELECT partition, "offset", value_text,
    CASE WHEN wide THEN 'non_ascii'
         WHEN len(f) < 6 THEN 'too_few_fields'
         WHEN (f[2] <> '' AND NOT regexp_full_match(f[2], '[0-9]+')) OR (f[3] <> '' AND NOT regexp_full_match(f[3], '[0-9]+'))
           OR (f[4] <> '' AND NOT regexp_full_match(f[4], '[0-9]+')) OR (f[6] <> '' AND NOT regexp_full_match(f[6], '[0-9]+'))
           THEN 'bad_number'
         WHEN f[1] = '' OR f[2] = '' OR f[3] = '' OR f[4] = '' OR f[5] = '' OR f[6] = '' THEN 'missing_field'
    END AS reason
  FROM r
)
SELECT * FROM classified WHERE reason IS NOT NULL
