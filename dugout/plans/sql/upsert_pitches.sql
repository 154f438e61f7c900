-- Latest delivery per natural key; ties go to the greatest clean values, NULL lowest.
WITH k AS (
    SELECT *, row_number() OVER (
        PARTITION BY game_id, at_bat_number, pitch_number
        ORDER BY landed_at DESC NULLS LAST, batter_id DESC NULLS LAST, pitcher_id DESC NULLS LAST,
                 pitch_type DESC NULLS LAST, velocity_mph DESC NULLS LAST, plate_x DESC NULLS LAST,
                 plate_z DESC NULLS LAST, zone DESC NULLS LAST, pitch_result DESC NULLS LAST,
                 hit_type DESC NULLS LAST, launch_angle DESC NULLS LAST, exit_velocity DESC NULLS LAST,
                 inning DESC NULLS LAST, half_inning DESC NULLS LAST, outs_before DESC NULLS LAST,
                 runner_on_1b DESC NULLS LAST, runner_on_2b DESC NULLS LAST, runner_on_3b DESC NULLS LAST,
                 home_score DESC NULLS LAST, away_score DESC NULLS LAST, home_team DESC NULLS LAST,
                 away_team DESC NULLS LAST, game_date DESC NULLS LAST) AS rn
    FROM clean_pitches
    WHERE at_bat_number IS NOT NULL AND pitch_number IS NOT NULL
)
SELECT game_id, batter_id, pitcher_id, at_bat_number, pitch_number, pitch_type, velocity_mph,
       plate_x, plate_z, zone, pitch_result, hit_type, launch_angle, exit_velocity, inning,
       half_inning, outs_before, runner_on_1b, runner_on_2b, runner_on_3b, home_score, away_score,
       home_team, away_team, game_date, landed_at
FROM k WHERE rn = 1
