-- Plate appearances from cleaned pitches: end-of-PA state, mapped result, real runs.
pa_state AS (
    SELECT
        game_id,
        at_bat_number,
        max(CASE WHEN batter_id IS NOT NULL THEN struct_pack(o_null := pitch_number IS NULL, o := coalesce(pitch_number, 0), v := batter_id) END).v AS batter_id,
        max(CASE WHEN pitcher_id IS NOT NULL THEN struct_pack(o_null := pitch_number IS NULL, o := coalesce(pitch_number, 0), v := pitcher_id) END).v AS pitcher_id,
        max(CASE WHEN inning IS NOT NULL THEN struct_pack(o_null := pitch_number IS NULL, o := coalesce(pitch_number, 0), v := inning) END).v AS inning,
        max(CASE WHEN half_inning IS NOT NULL THEN struct_pack(o_null := pitch_number IS NULL, o := coalesce(pitch_number, 0), v := half_inning) END).v AS half_inning,
        max(CASE WHEN outs_before IS NOT NULL THEN struct_pack(o_null := pitch_number IS NULL, o := coalesce(pitch_number, 0), v := outs_before) END).v AS outs_before,
        max(CASE WHEN runner_on_1b IS NOT NULL THEN struct_pack(o_null := pitch_number IS NULL, o := coalesce(pitch_number, 0), v := runner_on_1b) END).v AS runner_on_1b,
        max(CASE WHEN runner_on_2b IS NOT NULL THEN struct_pack(o_null := pitch_number IS NULL, o := coalesce(pitch_number, 0), v := runner_on_2b) END).v AS runner_on_2b,
        max(CASE WHEN runner_on_3b IS NOT NULL THEN struct_pack(o_null := pitch_number IS NULL, o := coalesce(pitch_number, 0), v := runner_on_3b) END).v AS runner_on_3b,
        max(CASE WHEN hit_type IS NOT NULL THEN struct_pack(o_null := pitch_number IS NULL, o := coalesce(pitch_number, 0), v := hit_type) END).v AS hit_type,
        max(CASE WHEN home_score IS NOT NULL THEN struct_pack(o_null := pitch_number IS NULL, o := coalesce(pitch_number, 0), v := home_score) END).v AS home_score,
        max(CASE WHEN away_score IS NOT NULL THEN struct_pack(o_null := pitch_number IS NULL, o := coalesce(pitch_number, 0), v := away_score) END).v AS away_score,
        max(CASE WHEN game_date IS NOT NULL THEN struct_pack(o_null := pitch_number IS NULL, o := coalesce(pitch_number, 0), v := game_date) END).v AS game_date,
        max(post_away_score) AS max_post_away,
        min(away_score) AS min_pre_away,
        max(post_home_score) AS max_post_home,
        min(home_score) AS min_pre_home
    FROM clean_pitches
    WHERE at_bat_number IS NOT NULL
    GROUP BY game_id, at_bat_number
),
pa_runs AS (
    SELECT
        CAST(game_id AS BIGINT) AS game_id,
        CAST(at_bat_number AS BIGINT) AS at_bat_number,
        CAST(batter_id AS BIGINT) AS batter_id,
        CAST(pitcher_id AS BIGINT) AS pitcher_id,
        CAST(inning AS BIGINT) AS inning,
        half_inning,
        CAST(outs_before AS BIGINT) AS outs_before,
        runner_on_1b,
        runner_on_2b,
        runner_on_3b,
        hit_type,
        CAST(home_score AS BIGINT) AS home_score,
        CAST(away_score AS BIGINT) AS away_score,
        CAST(game_date AS TIMESTAMP) AS game_date,
        CASE
            WHEN hit_type IN ('single', 'double', 'triple', 'home_run', 'strikeout', 'walk', 'field_out', 'sac_fly', 'sac_bunt') THEN hit_type
            WHEN hit_type = 'hit_by_pitch' THEN 'hbp'
            WHEN hit_type = 'grounded_into_double_play' THEN 'gdp'
            WHEN hit_type = 'force_out' THEN 'field_out'
            ELSE 'other'
        END AS result,
        coalesce(hit_type IN ('single', 'double', 'triple', 'home_run'), false) AS is_hit,
        CAST(CASE WHEN half_inning = 'top' THEN max_post_away - min_pre_away
                  WHEN half_inning = 'bot' THEN max_post_home - min_pre_home END AS BIGINT) AS runs_scored,
        false AS is_rbi,
        CAST(CASE WHEN half_inning = 'top' THEN min_pre_away
                  WHEN half_inning = 'bot' THEN min_pre_home END AS BIGINT) AS start_score
    FROM pa_state
),
at_bats AS (
    SELECT game_id, at_bat_number, batter_id, pitcher_id, inning, half_inning, outs_before,
           runner_on_1b, runner_on_2b, runner_on_3b, hit_type, home_score, away_score, game_date,
           result, is_hit, CAST(0 AS BIGINT) AS runs_scored, is_rbi
    FROM pa_runs
)
