-- Counting totals per batter over all plate appearances.
SELECT batter_id,
       count(*) AS plate_appearances,
       count(*) FILTER (WHERE is_hit) AS hits,
       count(*) FILTER (WHERE result = 'home_run') AS home_runs,
       count(*) FILTER (WHERE result = 'walk') AS walks,
       count(*) FILTER (WHERE result = 'strikeout') AS strikeouts,
       count(*) FILTER (WHERE result = 'single') + 2 * count(*) FILTER (WHERE result = 'double')
         + 3 * count(*) FILTER (WHERE result = 'triple') + 4 * count(*) FILTER (WHERE result = 'home_run') AS total_bases,
       count(*) FILTER (WHERE result IN ('single', 'double', 'triple', 'home_run', 'walk', 'hbp')) AS times_on_base
FROM at_bats GROUP BY batter_id
