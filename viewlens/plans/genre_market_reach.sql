-- People per market and trimmed genre, over distinct households of the market that watched the genre.
WITH sizes AS (
  SELECT TRY_CAST(household_id AS BIGINT) AS hn, max(household_size) AS size
  FROM households WHERE regexp_full_match(household_id, '[0-9]+') GROUP BY 1
), tokens AS (
  SELECT DISTINCT prog_code, genre FROM (
    SELECT prog_code, trim(unnest(string_split(genre, ','))) AS genre FROM airings WHERE genre IS NOT NULL
  ) WHERE genre <> ''
), watched AS (
  SELECT DISTINCT s.hn, s.size, t.genre
  FROM viewing v JOIN devices d ON v.device_id = d.device_id JOIN sizes s ON d.household_id = s.hn
  JOIN tokens t ON t.prog_code = v.prog_code
), markets AS (
  SELECT DISTINCT d.household_id AS hn, d.dma FROM devices d JOIN sizes s ON d.household_id = s.hn
  WHERE d.dma IS NOT NULL
)
SELECT m.dma, w.genre, CAST(sum(w.size) AS BIGINT) AS total_people
FROM watched w JOIN markets m ON w.hn = m.hn GROUP BY m.dma, w.genre
