-- Distinct airings flagged when a trimmed genre token is one of the six listed genres.
WITH a AS (SELECT DISTINCT prog_code, title, genre, air_date, air_time, duration FROM airings)
SELECT *, coalesce(len(list_intersect(
    list_transform(string_split(genre, ','), lambda x: trim(x)),
    ['Collectibles', 'Art', 'Snowmobile', 'Public affairs', 'Animated', 'Music'])) > 0, false) AS has_listed_genre
FROM a
