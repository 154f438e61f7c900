-- Dimension rows pointing at a team, game or player that does not exist.
SELECT 'players' AS table_name, 'fk:team_id' AS rule, CAST(player_id AS VARCHAR) AS row_key, team_id AS missing_value
FROM players WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)
UNION ALL SELECT 'games', 'fk:home_team_id', CAST(game_id AS VARCHAR), home_team_id
FROM games WHERE home_team_id IS NOT NULL AND home_team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)
UNION ALL SELECT 'games', 'fk:away_team_id', CAST(game_id AS VARCHAR), away_team_id
FROM games WHERE away_team_id IS NOT NULL AND away_team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)
UNION ALL SELECT 'lineups', 'fk:game_id', CAST(lineup_id AS VARCHAR), game_id
FROM lineups WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL)
UNION ALL SELECT 'lineups', 'fk:player_id', CAST(lineup_id AS VARCHAR), player_id
FROM lineups WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL)
UNION ALL SELECT 'lineups', 'fk:team_id', CAST(lineup_id AS VARCHAR), team_id
FROM lineups WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)
