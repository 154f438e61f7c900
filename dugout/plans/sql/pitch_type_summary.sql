-- Pitch count and mean velocity per pitch type, most frequent first.
WITH c AS (
    SELECT pitch_type, count(*) AS n,
           sum(CAST(velocity_mph * 100 AS BIGINT)) AS vs, count(velocity_mph) AS vn
    FROM clean_pitches GROUP BY pitch_type
)
SELECT pitch_type, n AS pitches,
       CASE WHEN vn = 0 THEN NULL ELSE sign(vs) * ((2 * abs(vs) + 10 * vn) // (20 * vn)) / 10.0 END AS avg_velocity
FROM c
ORDER BY pitches DESC, pitch_type NULLS LAST
