-- Cleaned pitch rows (plus the raw columns some reports need), from pitch_feed.
clean_pitches AS (
    SELECT
        CAST(game_pk AS INTEGER) AS game_id,
        CAST(batter AS INTEGER) AS batter_id,
        CAST(pitcher AS INTEGER) AS pitcher_id,
        CAST(at_bat_number AS INTEGER) AS at_bat_number,
        TRY_CAST(round(CASE WHEN regexp_full_match(pitch_number, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
            THEN TRY_CAST(regexp_replace(pitch_number, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS INTEGER) AS pitch_number,
        pitch_type,
        TRY_CAST(round(CASE WHEN regexp_full_match(release_speed, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
            THEN TRY_CAST(regexp_replace(release_speed, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 2) AS DECIMAL(5,2)) AS velocity_mph,
        TRY_CAST(round(CASE WHEN regexp_full_match(plate_x, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
            THEN TRY_CAST(regexp_replace(plate_x, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 3) AS DECIMAL(6,3)) AS plate_x,
        TRY_CAST(round(CASE WHEN regexp_full_match(plate_z, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
            THEN TRY_CAST(regexp_replace(plate_z, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 3) AS DECIMAL(6,3)) AS plate_z,
        CAST(zone AS INTEGER) AS zone,
        description AS pitch_result,
        events AS hit_type,
        TRY_CAST(round(CASE WHEN regexp_full_match(launch_angle, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
            THEN TRY_CAST(regexp_replace(launch_angle, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 2) AS DECIMAL(6,2)) AS launch_angle,
        TRY_CAST(round(CASE WHEN regexp_full_match(launch_speed, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
            THEN TRY_CAST(regexp_replace(launch_speed, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 2) AS DECIMAL(6,2)) AS exit_velocity,
        TRY_CAST(round(CASE WHEN regexp_full_match(inning, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
            THEN TRY_CAST(regexp_replace(inning, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS INTEGER) AS inning,
        regexp_replace(lower(inning_topbot), '\s', '', 'g') AS half_inning,
        TRY_CAST(round(CASE WHEN regexp_full_match(outs_when_up, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
            THEN TRY_CAST(regexp_replace(outs_when_up, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS INTEGER) AS outs_before,
        on_1b IS NOT NULL AS runner_on_1b,
        on_2b IS NOT NULL AS runner_on_2b,
        on_3b IS NOT NULL AS runner_on_3b,
        CAST(home_score AS INTEGER) AS home_score,
        CAST(away_score AS INTEGER) AS away_score,
        home_team,
        away_team,
        CASE WHEN regexp_full_match(game_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(game_date AS DATE) END AS game_date,
        post_home_score,
        post_away_score,
        landed_at,
        on_1b,
        on_2b,
        on_3b,
        stand,
        p_throws
    FROM pitch_feed
    WHERE game_pk IS NOT NULL AND batter IS NOT NULL AND pitcher IS NOT NULL
)
