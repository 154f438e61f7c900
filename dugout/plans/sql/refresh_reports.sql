-- Row counts of the five core reports.
SELECT 'batting_performance' AS report_name, count(*) AS row_count FROM (
WITH counts AS (
    SELECT batter_id,
           count(*) AS pa,
           count(*) FILTER (WHERE is_hit) AS hits,
           count(*) FILTER (WHERE result = 'home_run') AS hr,
           count(*) FILTER (WHERE result = 'walk') AS bb,
           count(*) FILTER (WHERE result = 'strikeout') AS k,
           count(*) FILTER (WHERE result = 'single') + 2 * count(*) FILTER (WHERE result = 'double')
             + 3 * count(*) FILTER (WHERE result = 'triple') + 4 * count(*) FILTER (WHERE result = 'home_run') AS tb,
           count(*) FILTER (WHERE result IN ('single', 'double', 'triple', 'home_run', 'walk', 'hbp')) AS ob
    FROM at_bats
    GROUP BY batter_id
    HAVING count(*) >= 20
)
SELECT batter_id,
       pa AS plate_appearances, hits, hr AS home_runs, bb AS walks, k AS strikeouts,
       CASE WHEN pa - bb = 0 THEN NULL ELSE ((2000 * hits + (pa - bb)) // (2 * (pa - bb))) / 1000.0 END AS batting_avg,
       ((2000 * ob + pa) // (2 * pa)) / 1000.0 AS obp,
       CASE WHEN pa - bb = 0 THEN NULL ELSE ((2000 * tb + (pa - bb)) // (2 * (pa - bb))) / 1000.0 END AS slg,
       CASE WHEN pa - bb = 0 THEN NULL
            ELSE ((2000 * (ob * (pa - bb) + tb * pa) + pa * (pa - bb)) // (2 * pa * (pa - bb))) / 1000.0 END AS ops,
       ((2000 * k + pa) // (2 * pa)) / 1000.0 AS strikeout_rate,
       ((2000 * bb + pa) // (2 * pa)) / 1000.0 AS walk_rate
FROM counts
ORDER BY ops DESC NULLS FIRST, batter_id
)
UNION ALL
SELECT 'clutch_hitting' AS report_name, count(*) AS row_count FROM (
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
)
UNION ALL
SELECT 'pitcher_batter_matchups' AS report_name, count(*) AS row_count FROM (
WITH c AS (
    SELECT pitcher_id, batter_id, pitch_type,
           count(*) AS n,
           count(*) FILTER (WHERE pitch_result IN ('swinging_strike', 'swinging_strike_blocked')) AS sw,
           count(*) FILTER (WHERE pitch_result = 'called_strike') AS cs,
           count(*) FILTER (WHERE pitch_result = 'hit_into_play') AS bip,
           count(*) FILTER (WHERE hit_type IN ('single', 'double', 'triple', 'home_run')) AS h,
           count(*) FILTER (WHERE hit_type = 'home_run') AS hr,
           sum(CAST(velocity_mph * 100 AS BIGINT)) AS vs, count(velocity_mph) AS vn,
           sum(CAST(exit_velocity * 100 AS BIGINT)) AS es, count(exit_velocity) AS en,
           sum(CAST(launch_angle * 100 AS BIGINT)) AS las, count(launch_angle) AS lan
    FROM clean_pitches
    WHERE pitch_type IS NOT NULL
    GROUP BY pitcher_id, batter_id, pitch_type
    HAVING count(*) >= 3
)
SELECT pitcher_id, batter_id, pitch_type, n AS pitches_thrown,
       CASE WHEN vn = 0 THEN NULL ELSE sign(vs) * ((2 * abs(vs) + 10 * vn) // (20 * vn)) / 10.0 END AS avg_velocity,
       ((2000 * sw + n) // (2 * n)) / 1000.0 AS whiff_rate,
       ((2000 * cs + n) // (2 * n)) / 1000.0 AS called_strike_rate,
       ((2000 * (sw + cs) + n) // (2 * n)) / 1000.0 AS total_strike_rate,
       bip AS balls_in_play,
       h AS hits_allowed,
       CASE WHEN bip = 0 THEN NULL ELSE ((2000 * h + bip) // (2 * bip)) / 1000.0 END AS babip_allowed,
       hr AS home_runs_allowed,
       CASE WHEN en = 0 THEN NULL ELSE sign(es) * ((2 * abs(es) + 10 * en) // (20 * en)) / 10.0 END AS avg_exit_velo_allowed,
       CASE WHEN lan = 0 THEN NULL ELSE sign(las) * ((2 * abs(las) + 10 * lan) // (20 * lan)) / 10.0 END AS avg_launch_angle
FROM c
ORDER BY pitcher_id, batter_id, pitches_thrown DESC, pitch_type
)
UNION ALL
SELECT 'rolling_trends' AS report_name, count(*) AS row_count FROM (
WITH g AS (
    SELECT batter_id, game_id, game_date,
           count(*) AS pa,
           count(*) FILTER (WHERE is_hit) AS hits,
           count(*) FILTER (WHERE result = 'home_run') AS hr,
           count(*) FILTER (WHERE result IN ('walk', 'hbp')) AS w,
           count(*) FILTER (WHERE result = 'strikeout') AS k,
           count(*) FILTER (WHERE result = 'single') + 2 * count(*) FILTER (WHERE result = 'double')
             + 3 * count(*) FILTER (WHERE result = 'triple') + 4 * count(*) FILTER (WHERE result = 'home_run') AS tb
    FROM at_bats WHERE game_date IS NOT NULL
    GROUP BY batter_id, game_id, game_date
),
r AS (
    SELECT *,
           row_number() OVER (PARTITION BY batter_id ORDER BY game_date, game_id) AS game_seq,
           sum(hits) OVER win AS rh, sum(pa) OVER win AS rpa, sum(w) OVER win AS rw,
           sum(tb) OVER win AS rtb, sum(hr) OVER win AS rhr, sum(k) OVER win AS rk
    FROM g
    WINDOW win AS (PARTITION BY batter_id ORDER BY game_date, game_id ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
)
SELECT batter_id, game_date, CAST(game_seq AS INTEGER) AS game_seq, pa, hits,
       CASE WHEN pa - w = 0 THEN NULL ELSE ((2000 * hits + (pa - w)) // (2 * (pa - w))) / 1000.0 END AS game_avg,
       CASE WHEN rpa - rw = 0 THEN NULL ELSE ((2000 * rh + (rpa - rw)) // (2 * (rpa - rw))) / 1000.0 END AS rolling_avg,
       ((2000 * (rh + rw) + rpa) // (2 * rpa)) / 1000.0 AS rolling_obp,
       CASE WHEN rpa - rw = 0 THEN NULL ELSE ((2000 * rtb + (rpa - rw)) // (2 * (rpa - rw))) / 1000.0 END AS rolling_slg,
       CASE WHEN rpa - rw = 0 THEN NULL
            ELSE ((2000 * ((rh + rw) * (rpa - rw) + rtb * rpa) + rpa * (rpa - rw)) // (2 * rpa * (rpa - rw))) / 1000.0 END AS rolling_ops,
       ((2000 * rk + rpa) // (2 * rpa)) / 1000.0 AS rolling_k_rate,
       CAST(rhr AS BIGINT) AS rolling_15g_hr
FROM r
WHERE game_seq >= 15
ORDER BY batter_id, game_date, game_seq
)
UNION ALL
SELECT 'run_expectancy' AS report_name, count(*) AS row_count FROM (
WITH s AS (
    SELECT CASE WHEN runner_on_1b IS NULL OR runner_on_2b IS NULL OR runner_on_3b IS NULL THEN '___'
                ELSE (CASE WHEN runner_on_1b THEN '1' ELSE '_' END) || (CASE WHEN runner_on_2b THEN '2' ELSE '_' END)
                     || (CASE WHEN runner_on_3b THEN '3' ELSE '_' END) END AS base_state,
           outs_before AS outs, runs_scored
    FROM pa_runs
    WHERE outs_before BETWEEN 0 AND 2
),
a AS (
    SELECT base_state, outs, count(*) AS situations, sum(runs_scored) AS total_runs,
           count(runs_scored) AS n, count(*) FILTER (WHERE runs_scored > 0) AS scored,
           max(runs_scored) AS mx
    FROM s GROUP BY base_state, outs
),
r AS (
    SELECT base_state, outs, situations,
           CASE WHEN n = 0 THEN NULL ELSE sign(total_runs) * ((2000 * abs(total_runs) + n) // (2 * n)) / 1000.0 END AS avg_runs_expected,
           ((2000 * scored + situations) // (2 * situations)) / 1000.0 AS pct_scored,
           CAST(mx AS DOUBLE) AS max_runs_scored,
           CAST(total_runs AS BIGINT) AS total_runs
    FROM a
)
SELECT *, CAST(rank() OVER (PARTITION BY outs ORDER BY avg_runs_expected DESC NULLS FIRST) AS INTEGER) AS rank_within_outs
FROM r
ORDER BY outs, avg_runs_expected DESC NULLS FIRST, base_state
)
