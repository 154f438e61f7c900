-- Average run value of each plate-appearance result.
WITH finals AS (
    SELECT CAST(game_id AS BIGINT) AS game_id, CAST(inning AS BIGINT) AS inning, half_inning,
           max(CASE WHEN half_inning = 'top' THEN post_away_score ELSE post_home_score END) AS final_score
    FROM clean_pitches WHERE half_inning IN ('top', 'bot')
    GROUP BY 1, 2, 3
),
p AS (
    SELECT a.game_id, a.inning, a.half_inning, a.at_bat_number, a.result, a.runs_scored,
           CASE WHEN runner_on_1b IS NULL OR runner_on_2b IS NULL OR runner_on_3b IS NULL THEN '___'
                ELSE (CASE WHEN runner_on_1b THEN '1' ELSE '_' END) || (CASE WHEN runner_on_2b THEN '2' ELSE '_' END)
                     || (CASE WHEN runner_on_3b THEN '3' ELSE '_' END) END AS base_state,
           a.outs_before AS outs, f.final_score - a.start_score AS rte
    FROM pa_runs a LEFT JOIN finals f
      ON f.game_id = a.game_id AND f.inning = a.inning AND f.half_inning = a.half_inning
    WHERE a.outs_before BETWEEN 0 AND 2 AND a.half_inning IN ('top', 'bot')
),
m AS (SELECT base_state, outs, CAST(sum(rte) AS DOUBLE) / nullif(count(rte), 0) AS v FROM p GROUP BY 1, 2),
v AS (
    SELECT p.*, m.v AS start_value,
           lead(m.v) OVER w AS next_value,
           lead(1) OVER w AS has_next
    FROM p LEFT JOIN m ON m.base_state = p.base_state AND m.outs = p.outs
    WINDOW w AS (PARTITION BY p.game_id, p.inning, p.half_inning ORDER BY p.at_bat_number)
),
rv AS (
    SELECT result,
           CASE WHEN has_next IS NOT NULL AND inning IS NOT NULL THEN next_value ELSE 0 END - start_value + runs_scored AS run_value
    FROM v
)
SELECT result, count(*) AS plate_appearances,
       round(avg(run_value), 3) AS avg_run_value
FROM rv
GROUP BY result
ORDER BY plate_appearances DESC, result
