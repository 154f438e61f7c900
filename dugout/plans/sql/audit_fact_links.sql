-- Pitch ids with no parent row.
SELECT 'pitches.batter_id' AS link, CAST(batter_id AS BIGINT) AS missing_value, count(*) AS pitches
FROM clean_pitches WHERE batter_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'pitches.pitcher_id', CAST(pitcher_id AS BIGINT), count(*)
FROM clean_pitches WHERE pitcher_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'pitches.game_id', CAST(game_id AS BIGINT), count(*)
FROM clean_pitches WHERE game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL) GROUP BY 1, 2
