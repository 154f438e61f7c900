-- Pitch effectiveness per pitcher, batter and pitch type with at least 3 pitches.
WITH c AS (
    SELECT pitcher_id, batter_id, pitch_type,
           count(*) AS n,
           count(*) FILTER (WHERE pitch_result IN ('swinging_strike', 'swinging_strike_blocked')) AS sw,
           count(*) FILTER (WHERE pitch_result = 'called_strike') AS cs,
           count(*) FILTER (WHERE pitch_result = 'hit_into_play') AS bip,
           count(*) FILTER (WHERE hit_type IN ('single', 'double', 'triple', 'home_run')) AS h,
           count(*) FILTER (WHERE hit_type = 'home_run') AS hr,
           sum(CAST(velocity_mph * 100 AS BIGINT)) AS vs, count(velocity_mph) AS vn,
           sum(CAST(exit_velocity * 100 AS BIGINT)) AS es, count(exit_velocity) AS en,
           sum(CAST(launch_angle * 100 AS BIGINT)) AS las, count(launch_angle) AS lan
    FROM clean_pitches
    WHERE pitch_type IS NOT NULL
    GROUP BY pitcher_id, batter_id, pitch_type
    HAVING count(*) >= 3
)
SELECT pitcher_id, batter_id, pitch_type, n AS pitches_thrown,
       CASE WHEN vn = 0 THEN NULL ELSE sign(vs) * ((2 * abs(vs) + 10 * vn) // (20 * vn)) / 10.0 END AS avg_velocity,
       ((2000 * sw + n) // (2 * n)) / 1000.0 AS whiff_rate,
       ((2000 * cs + n) // (2 * n)) / 1000.0 AS called_strike_rate,
       ((2000 * (sw + cs) + n) // (2 * n)) / 1000.0 AS total_strike_rate,
       bip AS balls_in_play,
       h AS hits_allowed,
       CASE WHEN bip = 0 THEN NULL ELSE ((2000 * h + bip) // (2 * bip)) / 1000.0 END AS babip_allowed,
       hr AS home_runs_allowed,
       CASE WHEN en = 0 THEN NULL ELSE sign(es) * ((2 * abs(es) + 10 * en) // (20 * en)) / 10.0 END AS avg_exit_velo_allowed,
       CASE WHEN lan = 0 THEN NULL ELSE sign(las) * ((2 * abs(las) + 10 * lan) // (20 * lan)) / 10.0 END AS avg_launch_angle
FROM c
ORDER BY pitcher_id, batter_id, pitches_thrown DESC, pitch_type
