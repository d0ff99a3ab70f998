-- Viewing of each trimmed genre per market: (viewing pair, genre row, market row) combinations.
WITH views AS (SELECT DISTINCT device_id, prog_code FROM viewing),
genres AS (
  SELECT prog_code, genre FROM (
    SELECT prog_code, trim(unnest(string_split(genre, ','))) AS genre
    FROM (SELECT DISTINCT prog_code, title, genre FROM airings) WHERE genre IS NOT NULL
  ) WHERE genre <> ''
),
markets AS (
  SELECT a.device_id, b.dma
  FROM (SELECT DISTINCT device_id, household_id FROM devices WHERE household_id IS NOT NULL) a
  JOIN (SELECT DISTINCT household_id, dma FROM devices WHERE dma IS NOT NULL AND dma <> 'Unknown') b
    ON a.household_id = b.household_id
)
SELECT m.dma, g.genre, count(*) AS popularity
FROM views v JOIN genres g ON v.prog_code = g.prog_code JOIN markets m ON v.device_id = m.device_id
GROUP BY m.dma, g.genre
