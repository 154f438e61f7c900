-- Rows that pass their own rules and whose parents were loaded, table by table.
WITH t AS (
    SELECT *, count(*) OVER (PARTITION BY team_id) = 1 AND team_id IS NOT NULL AND team_name IS NOT NULL
        AND abbreviation IS NOT NULL AND season_year IS NOT NULL AND coalesce(league IN ('AL', 'NL'), true)
        AND coalesce(division IN ('East', 'West', 'Central'), true) AND length(team_name) <= 100 AND length(abbreviation) <= 5 AS ok
    FROM teams
),
p AS (
    SELECT *, count(*) OVER (PARTITION BY player_id) = 1 AND player_id IS NOT NULL
        AND coalesce(bats IN ('L', 'R', 'S'), true) AND coalesce(throws IN ('L', 'R'), true)
        AND coalesce(length(first_name) <= 100, true) AND coalesce(length(last_name) <= 100, true) AND coalesce(length(position) <= 5, true)
        AND (team_id IS NULL OR EXISTS (SELECT 1 FROM t WHERE t.ok AND t.team_id = players.team_id)) AS ok
    FROM players
),
g AS (
    SELECT *, count(*) OVER (PARTITION BY game_id) = 1 AND game_id IS NOT NULL AND game_date IS NOT NULL AND season_year IS NOT NULL
        AND coalesce(game_type IN ('regular', 'playoff', 'wildcard'), true) AND coalesce(length(venue) <= 100, true)
        AND (home_team_id IS NULL OR EXISTS (SELECT 1 FROM t WHERE t.ok AND t.team_id = games.home_team_id))
        AND (away_team_id IS NULL OR EXISTS (SELECT 1 FROM t WHERE t.ok AND t.team_id = games.away_team_id)) AS ok
    FROM games
),
l AS (
    SELECT *, count(*) OVER (PARTITION BY lineup_id) = 1 AND lineup_id IS NOT NULL
        AND coalesce(batting_order BETWEEN 1 AND 9, true) AND coalesce(length(fielding_position) <= 5, true)
        AND (game_id IS NULL OR EXISTS (SELECT 1 FROM g WHERE g.ok AND g.game_id = lineups.game_id))
        AND (player_id IS NULL OR EXISTS (SELECT 1 FROM p WHERE p.ok AND p.player_id = lineups.player_id))
        AND (team_id IS NULL OR EXISTS (SELECT 1 FROM t WHERE t.ok AND t.team_id = lineups.team_id)) AS ok
    FROM lineups
),
a AS (
    SELECT *, EXISTS (SELECT 1 FROM g WHERE g.ok AND g.game_id = at_bats.game_id)
        AND EXISTS (SELECT 1 FROM p WHERE p.ok AND p.player_id = at_bats.batter_id)
        AND EXISTS (SELECT 1 FROM p WHERE p.ok AND p.player_id = at_bats.pitcher_id) AS ok
    FROM at_bats
),
c AS (
    SELECT EXISTS (SELECT 1 FROM p WHERE p.ok AND p.player_id = x.batter_id)
        AND EXISTS (SELECT 1 FROM p WHERE p.ok AND p.player_id = x.pitcher_id)
        AND (x.at_bat_number IS NULL
             OR EXISTS (SELECT 1 FROM a WHERE a.ok AND a.game_id = x.game_id AND a.at_bat_number = x.at_bat_number)) AS ok
    FROM clean_pitches x
)
SELECT 'teams' AS table_name, count(*) FILTER (WHERE ok) AS loaded, count(*) FILTER (WHERE NOT ok) AS rejected FROM t
UNION ALL SELECT 'players', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM p
UNION ALL SELECT 'games', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM g
UNION ALL SELECT 'lineups', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM l
UNION ALL SELECT 'at_bats', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM a
UNION ALL SELECT 'pitches', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM c
