-- How each batter fares against each pitch type.
WITH c AS (
    SELECT batter_id, pitch_type,
           count(*) AS n,
           count(*) FILTER (WHERE pitch_result IN ('swinging_strike', 'swinging_strike_blocked')) AS sw,
           count(*) FILTER (WHERE pitch_result = 'called_strike') AS cs,
           count(*) FILTER (WHERE pitch_result = 'hit_into_play') AS bip,
           count(*) FILTER (WHERE hit_type IN ('single', 'double', 'triple', 'home_run')) AS h,
           sum(CAST(exit_velocity * 100 AS BIGINT)) FILTER (WHERE pitch_result = 'hit_into_play') AS es,
           count(exit_velocity) FILTER (WHERE pitch_result = 'hit_into_play') AS en
    FROM clean_pitches
    WHERE pitch_type IS NOT NULL
    GROUP BY batter_id, pitch_type
)
SELECT batter_id, pitch_type, n AS pitches_seen,
       ((2000 * sw + n) // (2 * n)) / 1000.0 AS whiff_rate,
       ((2000 * cs + n) // (2 * n)) / 1000.0 AS called_strike_rate,
       bip AS balls_in_play,
       h AS hits,
       CASE WHEN en = 0 THEN NULL ELSE sign(es) * ((2 * abs(es) + 10 * en) // (20 * en)) / 10.0 END AS avg_exit_velocity
FROM c
