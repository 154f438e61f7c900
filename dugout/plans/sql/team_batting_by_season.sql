-- Rate line per batting team and season, with the team's name.
WITH game_teams AS (
    SELECT game_id, max(home_team) AS home_team, max(away_team) AS away_team
    FROM clean_pitches GROUP BY game_id
),
pas AS (
    SELECT CASE WHEN a.half_inning = 'top' THEN g.away_team ELSE g.home_team END AS team,
           CAST(year(a.game_date) AS INTEGER) AS season, a.is_hit, a.result
    FROM at_bats a LEFT JOIN game_teams g ON CAST(a.game_id AS INTEGER) = g.game_id
    WHERE a.game_date IS NOT NULL AND a.half_inning IN ('top', 'bot')
),
counts AS (
    SELECT team, season,
           count(*) AS pa,
           count(*) FILTER (WHERE is_hit) AS hits,
           count(*) FILTER (WHERE result = 'home_run') AS hr,
           count(*) FILTER (WHERE result = 'walk') AS bb,
           count(*) FILTER (WHERE result = 'strikeout') AS k,
           count(*) FILTER (WHERE result = 'single') + 2 * count(*) FILTER (WHERE result = 'double')
             + 3 * count(*) FILTER (WHERE result = 'triple') + 4 * count(*) FILTER (WHERE result = 'home_run') AS tb,
           count(*) FILTER (WHERE result IN ('single', 'double', 'triple', 'home_run', 'walk', 'hbp')) AS ob
    FROM pas GROUP BY team, season
),
names AS (
    SELECT abbreviation, season_year, arg_min(team_name, team_id) AS team_name
    FROM teams WHERE abbreviation IS NOT NULL AND season_year IS NOT NULL
    GROUP BY abbreviation, season_year
)
SELECT c.team, c.season, n.team_name,
       pa AS plate_appearances, hits, hr AS home_runs, bb AS walks, k AS strikeouts,
       CASE WHEN pa - bb = 0 THEN NULL ELSE ((2000 * hits + (pa - bb)) // (2 * (pa - bb))) / 1000.0 END AS batting_avg,
       ((2000 * ob + pa) // (2 * pa)) / 1000.0 AS obp,
       CASE WHEN pa - bb = 0 THEN NULL ELSE ((2000 * tb + (pa - bb)) // (2 * (pa - bb))) / 1000.0 END AS slg,
       CASE WHEN pa - bb = 0 THEN NULL
            ELSE ((2000 * (ob * (pa - bb) + tb * pa) + pa * (pa - bb)) // (2 * pa * (pa - bb))) / 1000.0 END AS ops
FROM counts c LEFT JOIN names n ON n.abbreviation = c.team AND n.season_year = c.season
ORDER BY c.season, c.team
