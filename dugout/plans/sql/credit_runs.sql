-- Every run with its runner, its batter and the pitcher who let the runner on base.
WITH first_pitches AS (
    SELECT game_id, at_bat_number, max(on_3b) AS third, max(on_2b) AS second, max(on_1b) AS first
    FROM (
        SELECT *, rank() OVER (PARTITION BY game_id, at_bat_number ORDER BY pitch_number NULLS LAST) AS place
        FROM clean_pitches WHERE at_bat_number IS NOT NULL
    )
    WHERE place = 1 GROUP BY game_id, at_bat_number
),
runs AS (
    SELECT r.*, list_filter([f.third, f.second, f.first], lambda x: x IS NOT NULL) AS on_base,
           unnest(range(1, r.runs_scored + 1)) AS run_number
    FROM pa_runs r JOIN first_pitches f USING (game_id, at_bat_number)
    WHERE r.runs_scored > 0
),
scored AS (
    SELECT *, run_number = len(on_base) + 1 AS own_run, on_base[run_number] AS runner FROM runs
),
charged AS (
    SELECT s.game_id, s.at_bat_number, s.run_number, arg_max(e.pitcher_id, e.at_bat_number) AS pitcher_id
    FROM scored s JOIN pa_runs e
      ON e.game_id = s.game_id AND e.inning = s.inning AND e.half_inning = s.half_inning
     AND e.batter_id = s.runner AND e.at_bat_number < s.at_bat_number
    GROUP BY s.game_id, s.at_bat_number, s.run_number
)
SELECT s.game_id, s.at_bat_number, CAST(s.run_number AS INTEGER) AS run_number,
       CASE WHEN own_run THEN s.batter_id ELSE s.runner END AS runner_id,
       s.batter_id, coalesce(c.pitcher_id, s.pitcher_id) AS charged_pitcher_id,
       coalesce(hit_type NOT IN ('strikeout', 'strikeout_double_play', 'field_error', 'grounded_into_double_play')
           AND NOT regexp_matches(hit_type, '^(caught_stealing|pickoff)'), false) AS is_rbi
FROM scored s LEFT JOIN charged c USING (game_id, at_bat_number, run_number)
