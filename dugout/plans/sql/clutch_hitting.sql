-- Top 30 qualifying batters by average with runners in scoring position.
WITH s AS (
    SELECT batter_id,
           count(*) AS total_pa,
           count(*) FILTER (WHERE is_hit) AS total_hits,
           count(*) FILTER (WHERE result IN ('walk', 'hbp')) AS total_walks,
           count(*) FILTER (WHERE coalesce(runner_on_2b OR runner_on_3b, false)) AS risp_pa,
           count(*) FILTER (WHERE is_hit AND coalesce(runner_on_2b OR runner_on_3b, false)) AS risp_hits,
           count(*) FILTER (WHERE coalesce(inning >= 7 AND abs(home_score - away_score) <= 2, false)) AS late_close_pa,
           count(*) FILTER (WHERE is_hit AND coalesce(inning >= 7 AND abs(home_score - away_score) <= 2, false)) AS late_close_hits,
           count(*) FILTER (WHERE coalesce(runner_on_1b AND runner_on_2b AND runner_on_3b, false)) AS bases_loaded_pa,
           count(*) FILTER (WHERE is_hit AND coalesce(runner_on_1b AND runner_on_2b AND runner_on_3b, false)) AS bases_loaded_hits,
           count(*) FILTER (WHERE coalesce(outs_before = 2, false)) AS two_out_pa,
           count(*) FILTER (WHERE is_hit AND coalesce(outs_before = 2, false)) AS two_out_hits
    FROM at_bats GROUP BY batter_id
),
q AS (
    SELECT *,
           CASE WHEN total_pa - total_walks = 0 THEN NULL
                ELSE (2000 * total_hits + (total_pa - total_walks)) // (2 * (total_pa - total_walks)) END AS overall_m,
           (2000 * risp_hits + risp_pa) // (2 * risp_pa) AS risp_m,
           rank() OVER (ORDER BY CAST(risp_hits AS DOUBLE) / risp_pa DESC NULLS FIRST) AS risp_rank
    FROM s WHERE total_pa >= 50 AND risp_pa >= 10
)
SELECT CAST(risp_rank AS INTEGER) AS risp_rank, batter_id, total_pa,
       overall_m / 1000.0 AS overall_avg,
       risp_pa, risp_m / 1000.0 AS risp_avg,
       late_close_pa,
       CASE WHEN late_close_pa = 0 THEN NULL ELSE ((2000 * late_close_hits + late_close_pa) // (2 * late_close_pa)) / 1000.0 END AS late_close_avg,
       two_out_pa,
       CASE WHEN two_out_pa = 0 THEN NULL ELSE ((2000 * two_out_hits + two_out_pa) // (2 * two_out_pa)) / 1000.0 END AS two_out_avg,
       bases_loaded_pa,
       CASE WHEN bases_loaded_pa = 0 THEN NULL ELSE ((2000 * bases_loaded_hits + bases_loaded_pa) // (2 * bases_loaded_pa)) / 1000.0 END AS bases_loaded_avg,
       (risp_m - overall_m) / 1000.0 AS clutch_delta
FROM q
WHERE risp_rank <= 30
ORDER BY risp_rank, batter_id
LIMIT 30
