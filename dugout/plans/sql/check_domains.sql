-- Dimension rows whose coded values fall outside their allowed sets.
SELECT 'teams' AS table_name, 'domain:league' AS rule, CAST(team_id AS VARCHAR) AS row_key FROM teams WHERE league NOT IN ('AL', 'NL')
UNION ALL SELECT 'teams', 'domain:division', CAST(team_id AS VARCHAR) FROM teams WHERE division NOT IN ('East', 'West', 'Central')
UNION ALL SELECT 'players', 'domain:bats', CAST(player_id AS VARCHAR) FROM players WHERE bats NOT IN ('L', 'R', 'S')
UNION ALL SELECT 'players', 'domain:throws', CAST(player_id AS VARCHAR) FROM players WHERE throws NOT IN ('L', 'R')
UNION ALL SELECT 'games', 'domain:game_type', CAST(game_id AS VARCHAR) FROM games WHERE game_type NOT IN ('regular', 'playoff', 'wildcard')
UNION ALL SELECT 'lineups', 'domain:batting_order', CAST(lineup_id AS VARCHAR) FROM lineups WHERE batting_order NOT BETWEEN 1 AND 9
