-- The batter rate line report with names from the players table.
WITH counts AS (
    SELECT batter_id,
           count(*) AS pa,
           count(*) FILTER (WHERE is_hit) AS hits,
           count(*) FILTER (WHERE result = 'walk') AS bb,
           count(*) FILTER (WHERE result = 'single') + 2 * count(*) FILTER (WHERE result = 'double')
             + 3 * count(*) FILTER (WHERE result = 'triple') + 4 * count(*) FILTER (WHERE result = 'home_run') AS tb,
           count(*) FILTER (WHERE result IN ('single', 'double', 'triple', 'home_run', 'walk', 'hbp')) AS ob
    FROM at_bats GROUP BY batter_id HAVING count(*) >= 20
),
names AS (
    SELECT player_id,
           max(struct_pack(l := coalesce(regexp_replace(last_name, '^\s+|\s+$', '', 'g') IS NOT NULL, false),
                           lv := coalesce(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), ''),
                           f := coalesce(regexp_replace(first_name, '^\s+|\s+$', '', 'g') IS NOT NULL, false),
                           fv := coalesce(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), ''),
                           last_name := regexp_replace(last_name, '^\s+|\s+$', '', 'g'),
                           first_name := regexp_replace(first_name, '^\s+|\s+$', '', 'g'))) AS n
    FROM players WHERE player_id IS NOT NULL GROUP BY player_id
)
SELECT c.batter_id, n.n.first_name AS first_name, n.n.last_name AS last_name,
       pa AS plate_appearances,
       CASE WHEN pa - bb = 0 THEN NULL ELSE ((2000 * hits + (pa - bb)) // (2 * (pa - bb))) / 1000.0 END AS batting_avg,
       ((2000 * ob + pa) // (2 * pa)) / 1000.0 AS obp,
       CASE WHEN pa - bb = 0 THEN NULL ELSE ((2000 * tb + (pa - bb)) // (2 * (pa - bb))) / 1000.0 END AS slg,
       CASE WHEN pa - bb = 0 THEN NULL
            ELSE ((2000 * (ob * (pa - bb) + tb * pa) + pa * (pa - bb)) // (2 * pa * (pa - bb))) / 1000.0 END AS ops
FROM counts c LEFT JOIN names n ON n.player_id = c.batter_id
ORDER BY ops DESC NULLS FIRST, c.batter_id
