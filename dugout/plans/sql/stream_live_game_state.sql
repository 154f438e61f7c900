-- Each game's state at its latest pitch in game order, with rows seen.
WITH r AS (
    SELECT *, row_number() OVER (
        PARTITION BY game_id
        ORDER BY (at_bat_number IS NOT NULL AND pitch_number IS NOT NULL) DESC, at_bat_number DESC, pitch_number DESC,
                 inning DESC NULLS LAST, half_inning DESC NULLS LAST, outs_before DESC NULLS LAST,
                 post_home_score DESC NULLS LAST, post_away_score DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY game_id) AS pitches,
           count(*) FILTER (WHERE at_bat_number IS NOT NULL AND pitch_number IS NOT NULL) OVER (PARTITION BY game_id) AS keyed
    FROM clean_pitches
)
SELECT game_id,
       CASE WHEN keyed > 0 THEN inning END AS inning,
       CASE WHEN keyed > 0 THEN half_inning END AS half_inning,
       CASE WHEN keyed > 0 THEN outs_before END AS outs_before,
       CASE WHEN keyed > 0 THEN post_home_score END AS home_score,
       CASE WHEN keyed > 0 THEN post_away_score END AS away_score,
       pitches
FROM r WHERE rn = 1
