-- Run value of each plate appearance, from unrounded base-out run expectancies.
run_finals AS (
    SELECT CAST(game_id AS BIGINT) AS game_id, CAST(inning AS BIGINT) AS inning, half_inning,
           max(CASE WHEN half_inning = 'top' THEN post_away_score ELSE post_home_score END) AS final_score
    FROM clean_pitches WHERE half_inning IN ('top', 'bot')
    GROUP BY 1, 2, 3
),
run_pas AS (
    SELECT a.game_id, a.inning, a.half_inning, a.at_bat_number, a.runs_scored,
           CASE WHEN runner_on_1b IS NULL OR runner_on_2b IS NULL OR runner_on_3b IS NULL THEN '___'
                ELSE (CASE WHEN runner_on_1b THEN '1' ELSE '_' END) || (CASE WHEN runner_on_2b THEN '2' ELSE '_' END)
                     || (CASE WHEN runner_on_3b THEN '3' ELSE '_' END) END AS base_state,
           a.outs_before AS outs, f.final_score - a.start_score AS rte
    FROM pa_runs a LEFT JOIN run_finals f
      ON f.game_id = a.game_id AND f.inning = a.inning AND f.half_inning = a.half_inning
    WHERE a.outs_before BETWEEN 0 AND 2 AND a.half_inning IN ('top', 'bot')
),
state_values AS (
    SELECT base_state, outs, CAST(sum(rte) AS DOUBLE) / nullif(count(rte), 0) AS v FROM run_pas GROUP BY 1, 2
),
run_values AS (
    SELECT p.game_id, p.at_bat_number,
           CASE WHEN lead(1) OVER w IS NOT NULL AND p.inning IS NOT NULL THEN lead(s.v) OVER w ELSE 0 END
               - s.v + p.runs_scored AS run_value
    FROM run_pas p LEFT JOIN state_values s ON s.base_state = p.base_state AND s.outs = p.outs
    WINDOW w AS (PARTITION BY p.game_id, p.inning, p.half_inning ORDER BY p.at_bat_number)
)
