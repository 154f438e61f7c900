-- Runs scored by base-out state.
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
