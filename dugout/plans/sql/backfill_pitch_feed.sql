-- Every raw row with a parseable game date.
SELECT * FROM pitch_feed
WHERE regexp_full_match(game_date, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(game_date AS DATE) IS NOT NULL
