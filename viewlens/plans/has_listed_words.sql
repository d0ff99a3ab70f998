-- Distinct airings flagged when the lower-cased title holds two different listed words.
WITH a AS (SELECT DISTINCT prog_code, title, genre, air_date, air_time, duration FROM airings)
SELECT *, coalesce(len(list_distinct(list_filter(string_split(lower(title), ' '),
    lambda x: x IN ('better', 'girls', 'the', 'call')))) >= 2, false) AS has_listed_words
FROM a
