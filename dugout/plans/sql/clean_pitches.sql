-- Typed pitch rows.
SELECT game_id, batter_id, pitcher_id, at_bat_number, pitch_number, pitch_type, velocity_mph,
       plate_x, plate_z, zone, pitch_result, hit_type, launch_angle, exit_velocity, inning,
       half_inning, outs_before, runner_on_1b, runner_on_2b, runner_on_3b, home_score, away_score,
       home_team, away_team, game_date
FROM clean_pitches
