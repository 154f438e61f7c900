-- League pitch mix per season.
WITH c AS (
    SELECT CAST(year(game_date) AS INTEGER) AS season, pitch_type, count(*) AS n,
           sum(CAST(velocity_mph * 100 AS BIGINT)) AS vs, count(velocity_mph) AS vn
    FROM clean_pitches
    WHERE pitch_type IS NOT NULL AND game_date IS NOT NULL
    GROUP BY CAST(year(game_date) AS INTEGER), pitch_type
),
t AS (SELECT *, sum(n) OVER (PARTITION BY season) AS total FROM c)
SELECT season, pitch_type, n AS pitches,
       ((2000 * n + total) // (2 * total)) / 1000.0 AS share,
       CASE WHEN vn = 0 THEN NULL ELSE sign(vs) * ((2 * abs(vs) + 10 * vn) // (20 * vn)) / 10.0 END AS avg_velocity
FROM t
ORDER BY season, pitches DESC, pitch_type
