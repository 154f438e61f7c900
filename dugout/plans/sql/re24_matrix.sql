-- Mean runs from each base-out state to the end of the half-inning.
WITH finals AS (
    SELECT CAST(game_id AS BIGINT) AS game_id, CAST(inning AS BIGINT) AS inning, half_inning,
           max(CASE WHEN half_inning = 'top' THEN post_away_score ELSE post_home_score END) AS final_score
    FROM clean_pitches WHERE half_inning IN ('top', 'bot')
    GROUP BY 1, 2, 3
),
p AS (
    SELECT CASE WHEN runner_on_1b IS NULL OR runner_on_2b IS NULL OR runner_on_3b IS NULL THEN '___'
                ELSE (CASE WHEN runner_on_1b THEN '1' ELSE '_' END) || (CASE WHEN runner_on_2b THEN '2' ELSE '_' END)
                     || (CASE WHEN runner_on_3b THEN '3' ELSE '_' END) END AS base_state,
           a.outs_before AS outs, f.final_score - a.start_score AS rte
    FROM pa_runs a LEFT JOIN finals f
      ON f.game_id = a.game_id AND f.inning = a.inning AND f.half_inning = a.half_inning
    WHERE a.outs_before BETWEEN 0 AND 2 AND a.half_inning IN ('top', 'bot')
),
s AS (SELECT base_state, outs, count(*) AS situations, sum(rte) AS total, count(rte) AS n FROM p GROUP BY 1, 2)
SELECT base_state, outs, situations,
       CASE WHEN n = 0 THEN NULL ELSE sign(total) * ((2000 * abs(total) + n) // (2 * n)) / 1000.0 END AS avg_runs_to_end
FROM s
ORDER BY outs, base_state
