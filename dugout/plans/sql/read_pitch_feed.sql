-- Raw rows of the 2023 regular season, untouched.
SELECT * FROM pitch_feed
WHERE regexp_full_match(game_date, '\d{4}-\d{2}-\d{2}')
  AND TRY_CAST(game_date AS DATE) BETWEEN DATE '2023-04-01' AND DATE '2023-09-30'
