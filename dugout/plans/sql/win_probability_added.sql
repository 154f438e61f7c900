-- Change of the home side's chance from one plate appearance to the next, per batter.
WITH won AS (
    SELECT game_id, CASE WHEN max(post_home_score) > max(post_away_score) THEN 1 ELSE 0 END AS home_won
    FROM clean_pitches GROUP BY game_id
    HAVING max(post_home_score) != max(post_away_score)
),
p AS (
    SELECT a.game_id, a.at_bat_number, a.batter_id, a.half_inning, w.home_won,
           avg(w.home_won) OVER (
               PARTITION BY a.inning, a.half_inning, a.outs_before, a.home_score - a.away_score,
                   CASE WHEN runner_on_1b IS NULL OR runner_on_2b IS NULL OR runner_on_3b IS NULL THEN 0
                        ELSE runner_on_1b::INT + 2 * runner_on_2b::INT + 4 * runner_on_3b::INT END) AS chance
    FROM at_bats a JOIN won w ON w.game_id = a.game_id
    WHERE a.half_inning IN ('top', 'bot') AND a.outs_before BETWEEN 0 AND 2 AND a.inning IS NOT NULL
      AND a.home_score IS NOT NULL AND a.away_score IS NOT NULL
),
c AS (
    SELECT batter_id, half_inning,
           coalesce(lead(chance) OVER (PARTITION BY game_id ORDER BY at_bat_number), home_won) - chance AS change
    FROM p
)
SELECT batter_id, count(*) AS plate_appearances,
       round(sum(CASE WHEN half_inning = 'top' THEN -change ELSE change END), 6) AS wpa
FROM c GROUP BY batter_id
