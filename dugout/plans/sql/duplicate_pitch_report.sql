-- Pitches delivered more than once: deliveries, distinct versions, first and last landing.
WITH k AS (
    SELECT *,
           TRY_CAST(round(CASE WHEN regexp_full_match(pitch_number, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
               THEN TRY_CAST(regexp_replace(pitch_number, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS INTEGER) AS pn
    FROM pitch_feed
),
v AS (
    SELECT game_pk, at_bat_number, pn, count(*) AS n, min(landed_at) AS f, max(landed_at) AS l
    FROM k
    WHERE game_pk IS NOT NULL AND at_bat_number IS NOT NULL AND pn IS NOT NULL
    GROUP BY pn, game_pk, game_date, game_type, batter, pitcher, at_bat_number, pitch_number, pitch_type, release_speed, release_spin_rate, plate_x, plate_z, zone, description, events, des, launch_speed, launch_angle, stand, p_throws, inning, inning_topbot, outs_when_up, on_1b, on_2b, on_3b, home_score, away_score, post_home_score, post_away_score, home_team, away_team
)
SELECT game_pk, at_bat_number, pn AS pitch_number, sum(n) AS deliveries, count(*) AS versions,
       min(f) AS first_landed, max(l) AS last_landed
FROM v
GROUP BY game_pk, at_bat_number, pn
HAVING sum(n) > 1
ORDER BY game_pk, at_bat_number, pitch_number
