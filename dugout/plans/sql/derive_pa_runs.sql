-- Plate appearances with runs scored during each.
SELECT game_id, at_bat_number, batter_id, pitcher_id, inning, half_inning, outs_before,
       runner_on_1b, runner_on_2b, runner_on_3b, hit_type, home_score, away_score, game_date,
       result, is_hit, runs_scored, is_rbi
FROM pa_runs
