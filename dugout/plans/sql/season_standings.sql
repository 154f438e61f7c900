-- Wins, losses and rank per team within its season, league and division.
WITH versions AS (SELECT DISTINCT * FROM games),
regular AS (
    SELECT * FROM versions
    WHERE game_id IN (SELECT game_id FROM versions GROUP BY game_id HAVING count(*) = 1)
      AND regexp_matches(game_type, '^\s*(?i:regular)\s*$')
      AND home_team_id <> away_team_id AND home_score <> away_score
),
results AS (
    SELECT home_team_id AS team_id, home_score AS own, away_score AS other FROM regular
    UNION ALL
    SELECT away_team_id, away_score, home_score FROM regular
),
records AS (
    SELECT t.team_id, t.season_year, t.league, t.division,
           count(*) FILTER (own > other) AS wins, count(*) FILTER (own < other) AS losses,
           CAST(sum(own) AS BIGINT) AS runs_for, CAST(sum(other) AS BIGINT) AS runs_against
    FROM results JOIN teams t USING (team_id)
    GROUP BY ALL
)
SELECT team_id, season_year, league, division, wins, losses,
       (2000 * wins + wins + losses) // (2 * (wins + losses)) / 1000 AS win_pct,
       runs_for, runs_against,
       (max(wins - losses) OVER d - (wins - losses)) / 2 AS games_behind,
       CAST(rank() OVER (PARTITION BY season_year, league, division ORDER BY wins / (wins + losses) DESC) AS INTEGER) AS division_rank
FROM records
WINDOW d AS (PARTITION BY season_year, league, division)
