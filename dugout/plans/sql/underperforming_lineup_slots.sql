-- Each team's batting-order slots against the league's same slot of the season.
WITH slots AS (
    SELECT game_id, player_id, min(batting_order) AS batting_order
    FROM lineups WHERE batting_order BETWEEN 1 AND 9 GROUP BY game_id, player_id
),
game_teams AS (
    SELECT game_id, max(home_team) AS home_team, max(away_team) AS away_team FROM clean_pitches GROUP BY game_id
),
pas AS (
    SELECT CASE WHEN a.half_inning = 'top' THEN g.away_team ELSE g.home_team END AS team,
           CAST(year(a.game_date) AS INTEGER) AS season, CAST(s.batting_order AS INTEGER) AS batting_order,
           r.run_value,
           a.hit_type IS NOT NULL AND a.hit_type NOT IN ('intent_walk', 'sac_bunt', 'sac_bunt_double_play', 'catcher_interf',
               'caught_stealing_2b', 'caught_stealing_3b', 'caught_stealing_home', 'pickoff_1b', 'pickoff_2b', 'pickoff_3b') AS counted,
           CASE a.result WHEN 'walk' THEN 696 WHEN 'hbp' THEN 726 WHEN 'single' THEN 883 WHEN 'double' THEN 1244
                         WHEN 'triple' THEN 1569 WHEN 'home_run' THEN 2004 ELSE 0 END AS weight
    FROM at_bats a
    JOIN slots s ON s.game_id = a.game_id AND s.player_id = a.batter_id
    JOIN game_teams g ON g.game_id = a.game_id
    LEFT JOIN run_values r ON r.game_id = a.game_id AND r.at_bat_number = a.at_bat_number
    WHERE a.game_date IS NOT NULL AND a.half_inning IN ('top', 'bot')
),
t AS (
    SELECT team, season, batting_order, count(*) AS plate_appearances, round(sum(run_value), 6) AS run_contribution,
           CAST(sum(weight) AS BIGINT) AS w, count(*) FILTER (WHERE counted) AS n
    FROM pas WHERE team IS NOT NULL GROUP BY 1, 2, 3
),
l AS (SELECT season, batting_order, CAST(sum(w) AS BIGINT) AS w, CAST(sum(n) AS BIGINT) AS n FROM t GROUP BY 1, 2),
r AS (
    SELECT t.*, CASE WHEN t.n > 0 THEN (2 * t.w + t.n) // (2 * t.n) END AS woba,
           CASE WHEN l.n > 0 THEN (2 * l.w + l.n) // (2 * l.n) END AS league
    FROM t JOIN l ON l.season = t.season AND l.batting_order = t.batting_order
)
SELECT team, season, batting_order, plate_appearances, woba / 1000.0 AS woba, run_contribution,
       league / 1000.0 AS league_woba, (woba - league) / 1000.0 AS woba_gap,
       CAST(rank() OVER (PARTITION BY team, season ORDER BY woba - league NULLS LAST) AS INTEGER) AS gap_rank
FROM r
