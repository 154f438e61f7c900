-- Each pitcher's pitch mix.
WITH c AS (
    SELECT pitcher_id, pitch_type,
           count(*) AS n,
           count(*) FILTER (WHERE pitch_result IN ('swinging_strike', 'swinging_strike_blocked')) AS sw,
           sum(CAST(velocity_mph * 100 AS BIGINT)) AS vs, count(velocity_mph) AS vn
    FROM clean_pitches
    WHERE pitch_type IS NOT NULL
    GROUP BY pitcher_id, pitch_type
),
t AS (SELECT *, sum(n) OVER (PARTITION BY pitcher_id) AS total FROM c)
SELECT pitcher_id, pitch_type, n AS pitches,
       ((2000 * n + total) // (2 * total)) / 1000.0 AS usage,
       CASE WHEN vn = 0 THEN NULL ELSE sign(vs) * ((2 * abs(vs) + 10 * vn) // (20 * vn)) / 10.0 END AS avg_velocity,
       ((2000 * sw + n) // (2 * n)) / 1000.0 AS whiff_rate
FROM t
