-- Situational counts per batter, no thresholds.
SELECT batter_id,
       count(*) AS total_pa,
       CAST(sum(CAST(is_hit AS INTEGER)) AS BIGINT) AS total_hits,
       count(*) FILTER (WHERE result IN ('walk', 'hbp')) AS total_walks,
       count(*) FILTER (WHERE coalesce(runner_on_2b OR runner_on_3b, false)) AS risp_pa,
       CAST(sum(CAST(is_hit AS INTEGER)) FILTER (WHERE coalesce(runner_on_2b OR runner_on_3b, false)) AS BIGINT) AS risp_hits,
       count(*) FILTER (WHERE coalesce(inning >= 7 AND abs(home_score - away_score) <= 2, false)) AS late_close_pa,
       CAST(sum(CAST(is_hit AS INTEGER)) FILTER (WHERE coalesce(inning >= 7 AND abs(home_score - away_score) <= 2, false)) AS BIGINT) AS late_close_hits,
       count(*) FILTER (WHERE coalesce(runner_on_1b AND runner_on_2b AND runner_on_3b, false)) AS bases_loaded_pa,
       CAST(sum(CAST(is_hit AS INTEGER)) FILTER (WHERE coalesce(runner_on_1b AND runner_on_2b AND runner_on_3b, false)) AS BIGINT) AS bases_loaded_hits,
       count(*) FILTER (WHERE coalesce(outs_before = 2, false)) AS two_out_pa,
       CAST(sum(CAST(is_hit AS INTEGER)) FILTER (WHERE coalesce(outs_before = 2, false)) AS BIGINT) AS two_out_hits
FROM at_bats
GROUP BY batter_id
