-- Rows loaded and quarantined per dimension table.
WITH t AS (
    SELECT *, count(*) OVER (PARTITION BY team_id) AS key_rows FROM teams
),
p AS (
    SELECT *, count(*) OVER (PARTITION BY player_id) AS key_rows FROM players
),
g AS (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS key_rows FROM games
),
l AS (
    SELECT *, count(*) OVER (PARTITION BY lineup_id) AS key_rows FROM lineups
),
tf AS (
    SELECT (team_id IS NULL OR key_rows > 1 OR team_name IS NULL OR abbreviation IS NULL OR season_year IS NULL
        OR coalesce(league NOT IN ('AL', 'NL'), false) OR coalesce(division NOT IN ('East', 'West', 'Central'), false)
        OR coalesce(length(team_name) > 100, false) OR coalesce(length(abbreviation) > 5, false) OR coalesce(length(league) > 2, false) OR coalesce(length(division) > 7, false)) AS failed
    FROM t
),
pf AS (
    SELECT (player_id IS NULL OR key_rows > 1
        OR coalesce(bats NOT IN ('L', 'R', 'S'), false) OR coalesce(throws NOT IN ('L', 'R'), false)
        OR coalesce(length(first_name) > 100, false) OR coalesce(length(last_name) > 100, false)
        OR coalesce(length(position) > 5, false) OR coalesce(length(bats) > 1, false) OR coalesce(length(throws) > 1, false)
        OR (team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL))) AS failed
    FROM p
),
gf AS (
    SELECT (game_id IS NULL OR key_rows > 1 OR game_date IS NULL OR season_year IS NULL
        OR coalesce(game_type NOT IN ('regular', 'playoff', 'wildcard'), false)
        OR coalesce(length(venue) > 100, false) OR coalesce(length(game_type) > 20, false)
        OR (home_team_id IS NOT NULL AND home_team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL))
        OR (away_team_id IS NOT NULL AND away_team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL))) AS failed
    FROM g
),
lf AS (
    SELECT (lineup_id IS NULL OR key_rows > 1
        OR coalesce(batting_order NOT BETWEEN 1 AND 9, false)
        OR coalesce(length(fielding_position) > 5, false)
        OR (game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL))
        OR (player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL))
        OR (team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL))) AS failed
    FROM l
)
SELECT 'teams' AS table_name, count(*) FILTER (WHERE NOT failed) AS loaded, count(*) FILTER (WHERE failed) AS quarantined FROM tf
UNION ALL SELECT 'players', count(*) FILTER (WHERE NOT failed), count(*) FILTER (WHERE failed) FROM pf
UNION ALL SELECT 'games', count(*) FILTER (WHERE NOT failed), count(*) FILTER (WHERE failed) FROM gf
UNION ALL SELECT 'lineups', count(*) FILTER (WHERE NOT failed), count(*) FILTER (WHERE failed) FROM lf
