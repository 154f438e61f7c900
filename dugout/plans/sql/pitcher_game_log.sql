-- Workload and results per pitcher per game.
WITH thrown AS (
    SELECT CAST(pitcher_id AS BIGINT) AS pitcher_id, CAST(game_id AS BIGINT) AS game_id, count(*) AS pitches
    FROM clean_pitches GROUP BY 1, 2
),
faced AS (
    SELECT pitcher_id, game_id,
           count(*) AS batters_faced,
           count(*) FILTER (WHERE result = 'strikeout') AS strikeouts,
           count(*) FILTER (WHERE result = 'walk') AS walks,
           count(*) FILTER (WHERE is_hit) AS hits_allowed,
           count(*) FILTER (WHERE result = 'home_run') AS home_runs_allowed
    FROM at_bats GROUP BY pitcher_id, game_id
)
SELECT coalesce(t.pitcher_id, f.pitcher_id) AS pitcher_id,
       coalesce(t.game_id, f.game_id) AS game_id,
       coalesce(t.pitches, 0) AS pitches,
       coalesce(f.batters_faced, 0) AS batters_faced,
       coalesce(f.strikeouts, 0) AS strikeouts,
       coalesce(f.walks, 0) AS walks,
       coalesce(f.hits_allowed, 0) AS hits_allowed,
       coalesce(f.home_runs_allowed, 0) AS home_runs_allowed
FROM thrown t FULL OUTER JOIN faced f ON t.pitcher_id = f.pitcher_id AND t.game_id = f.game_id
ORDER BY pitcher_id, game_id
