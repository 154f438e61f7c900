-- Key values that are NULL or used by more than one row.
SELECT 'teams' AS table_name, CAST(team_id AS VARCHAR) AS key_value, count(*) AS occurrences,
       count(DISTINCT struct_pack(a := team_name, b := abbreviation, c := league, d := division, e := season_year)) AS distinct_versions
FROM teams GROUP BY team_id HAVING team_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'players', CAST(player_id AS VARCHAR), count(*),
       count(DISTINCT struct_pack(a := team_id, b := first_name, c := last_name, d := position, e := bats, f := throws, g := birth_date, h := jersey_number))
FROM players GROUP BY player_id HAVING player_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'games', CAST(game_id AS VARCHAR), count(*),
       count(DISTINCT struct_pack(a := home_team_id, b := away_team_id, c := game_date, d := season_year, e := inning_final, f := home_score, g := away_score, h := venue, i := game_type))
FROM games GROUP BY game_id HAVING game_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'lineups', CAST(lineup_id AS VARCHAR), count(*),
       count(DISTINCT struct_pack(a := game_id, b := player_id, c := team_id, d := batting_order, e := fielding_position, f := is_starter))
FROM lineups GROUP BY lineup_id HAVING lineup_id IS NULL OR count(*) > 1
