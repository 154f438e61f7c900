-- Dimension rows whose text is longer than its declared width.
SELECT 'teams' AS table_name, 'width:team_name' AS rule, CAST(team_id AS VARCHAR) AS row_key FROM teams WHERE length(team_name) > 100
UNION ALL SELECT 'teams', 'width:abbreviation', CAST(team_id AS VARCHAR) FROM teams WHERE length(abbreviation) > 5
UNION ALL SELECT 'teams', 'width:league', CAST(team_id AS VARCHAR) FROM teams WHERE length(league) > 2
UNION ALL SELECT 'teams', 'width:division', CAST(team_id AS VARCHAR) FROM teams WHERE length(division) > 7
UNION ALL SELECT 'players', 'width:first_name', CAST(player_id AS VARCHAR) FROM players WHERE length(first_name) > 100
UNION ALL SELECT 'players', 'width:last_name', CAST(player_id AS VARCHAR) FROM players WHERE length(last_name) > 100
UNION ALL SELECT 'players', 'width:position', CAST(player_id AS VARCHAR) FROM players WHERE length(position) > 5
UNION ALL SELECT 'players', 'width:bats', CAST(player_id AS VARCHAR) FROM players WHERE length(bats) > 1
UNION ALL SELECT 'players', 'width:throws', CAST(player_id AS VARCHAR) FROM players WHERE length(throws) > 1
UNION ALL SELECT 'games', 'width:venue', CAST(game_id AS VARCHAR) FROM games WHERE length(venue) > 100
UNION ALL SELECT 'games', 'width:game_type', CAST(game_id AS VARCHAR) FROM games WHERE length(game_type) > 20
UNION ALL SELECT 'lineups', 'width:fielding_position', CAST(lineup_id AS VARCHAR) FROM lineups WHERE length(fielding_position) > 5
