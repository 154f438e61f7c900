-- Rate line per batting-order slot from plate appearances matched to lineups.
WITH slots AS (
    SELECT game_id, player_id, min(batting_order) AS batting_order
    FROM lineups WHERE batting_order BETWEEN 1 AND 9
    GROUP BY game_id, player_id
),
pas AS (
    SELECT s.batting_order, a.batter_id, a.is_hit, a.result
    FROM at_bats a JOIN slots s ON s.game_id = a.game_id AND s.player_id = a.batter_id
),
counts AS (
    SELECT batting_order,
           count(DISTINCT batter_id) AS batters,
           count(*) AS pa,
           count(*) FILTER (WHERE is_hit) AS hits,
           count(*) FILTER (WHERE result = 'home_run') AS hr,
           count(*) FILTER (WHERE result = 'walk') AS bb,
           count(*) FILTER (WHERE result = 'strikeout') AS k,
           count(*) FILTER (WHERE result = 'single') + 2 * count(*) FILTER (WHERE result = 'double')
             + 3 * count(*) FILTER (WHERE result = 'triple') + 4 * count(*) FILTER (WHERE result = 'home_run') AS tb,
           count(*) FILTER (WHERE result IN ('single', 'double', 'triple', 'home_run', 'walk', 'hbp')) AS ob
    FROM pas GROUP BY batting_order
)
SELECT CAST(batting_order AS INTEGER) AS batting_order, batters,
       pa AS plate_appearances, hits, hr AS home_runs, bb AS walks, k AS strikeouts,
       CASE WHEN pa - bb = 0 THEN NULL ELSE ((2000 * hits + (pa - bb)) // (2 * (pa - bb))) / 1000.0 END AS batting_avg,
       ((2000 * ob + pa) // (2 * pa)) / 1000.0 AS obp,
       CASE WHEN pa - bb = 0 THEN NULL ELSE ((2000 * tb + (pa - bb)) // (2 * (pa - bb))) / 1000.0 END AS slg,
       CASE WHEN pa - bb = 0 THEN NULL
            ELSE ((2000 * (ob * (pa - bb) + tb * pa) + pa * (pa - bb)) // (2 * pa * (pa - bb))) / 1000.0 END AS ops
FROM counts
ORDER BY batting_order
