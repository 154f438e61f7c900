-- Matchup counts per pitcher, batter, pitch type and zone with at least 3 pitches.
WITH c AS (
    SELECT pitcher_id, batter_id, pitch_type, zone,
           count(*) AS n,
           count(*) FILTER (WHERE pitch_result IN ('swinging_strike', 'swinging_strike_blocked')) AS sw,
           count(*) FILTER (WHERE pitch_result = 'called_strike') AS cs,
           count(*) FILTER (WHERE pitch_result = 'hit_into_play') AS bip,
           count(*) FILTER (WHERE hit_type IN ('single', 'double', 'triple', 'home_run')) AS h
    FROM clean_pitches
    WHERE pitch_type IS NOT NULL AND zone IS NOT NULL
    GROUP BY pitcher_id, batter_id, pitch_type, zone
    HAVING count(*) >= 3
)
SELECT pitcher_id, batter_id, pitch_type, zone, n AS pitches_thrown,
       ((2000 * sw + n) // (2 * n)) / 1000.0 AS whiff_rate,
       ((2000 * cs + n) // (2 * n)) / 1000.0 AS called_strike_rate,
       bip AS balls_in_play,
       h AS hits_allowed,
       CASE WHEN bip = 0 THEN NULL ELSE ((2000 * h + bip) // (2 * bip)) / 1000.0 END AS babip_allowed
FROM c
