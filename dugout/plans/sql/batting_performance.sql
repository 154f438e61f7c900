-- Rate line per batter with at least 20 plate appearances.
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
