-- Dimension rows lacking a required value.
SELECT 'teams' AS table_name, 'not_null:team_id' AS rule, CAST(team_id AS VARCHAR) AS row_key FROM teams WHERE team_id IS NULL
UNION ALL SELECT 'teams', 'not_null:team_name', CAST(team_id AS VARCHAR) FROM teams WHERE team_name IS NULL
UNION ALL SELECT 'teams', 'not_null:abbreviation', CAST(team_id AS VARCHAR) FROM teams WHERE abbreviation IS NULL
UNION ALL SELECT 'teams', 'not_null:season_year', CAST(team_id AS VARCHAR) FROM teams WHERE season_year IS NULL
UNION ALL SELECT 'players', 'not_null:player_id', CAST(player_id AS VARCHAR) FROM players WHERE player_id IS NULL
UNION ALL SELECT 'games', 'not_null:game_id', CAST(game_id AS VARCHAR) FROM games WHERE game_id IS NULL
UNION ALL SELECT 'games', 'not_null:game_date', CAST(game_id AS VARCHAR) FROM games WHERE game_date IS NULL
UNION ALL SELECT 'games', 'not_null:season_year', CAST(game_id AS VARCHAR) FROM games WHERE season_year IS NULL
UNION ALL SELECT 'lineups', 'not_null:lineup_id', CAST(lineup_id AS VARCHAR) FROM lineups WHERE lineup_id IS NULL
