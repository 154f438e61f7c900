-- One line per batter per game.
SELECT batter_id, game_id, game_date,
       count(*) AS pa,
       count(*) FILTER (WHERE is_hit) AS hits,
       count(*) FILTER (WHERE result = 'home_run') AS home_runs,
       count(*) FILTER (WHERE result IN ('walk', 'hbp')) AS walks,
       count(*) FILTER (WHERE result = 'strikeout') AS strikeouts,
       count(*) FILTER (WHERE result = 'single') + 2 * count(*) FILTER (WHERE result = 'double')
         + 3 * count(*) FILTER (WHERE result = 'triple') + 4 * count(*) FILTER (WHERE result = 'home_run') AS total_bases
FROM at_bats
WHERE game_date IS NOT NULL
GROUP BY batter_id, game_id, game_date
