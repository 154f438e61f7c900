-- Rolling 15-game form per batter once 15 games exist.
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
