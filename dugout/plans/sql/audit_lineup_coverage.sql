-- Batters with plate appearances in a game without a lineup row for it.
SELECT a.game_id, a.batter_id, count(*) AS plate_appearances
FROM at_bats a
WHERE NOT EXISTS (SELECT 1 FROM lineups l WHERE l.game_id = a.game_id AND l.player_id = a.batter_id)
GROUP BY a.game_id, a.batter_id
ORDER BY 1, 2
