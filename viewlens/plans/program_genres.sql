-- Trimmed, non-empty genre tokens of each program with their 1-based place in the genre text.
WITH pairs AS (SELECT DISTINCT prog_code, genre FROM airings WHERE genre IS NOT NULL),
pieces AS (
  SELECT prog_code, genre, CAST(generate_subscripts(string_split(genre, ','), 1) AS INTEGER) AS position,
    unnest(string_split(genre, ',')) AS piece
  FROM pairs
)
SELECT prog_code, genre, position, trim(piece) AS token FROM pieces WHERE trim(piece) <> ''
