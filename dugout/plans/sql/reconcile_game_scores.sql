-- Games whose feed final score disagrees with the games table, or exist on one side only.
WITH feed AS (
    SELECT CAST(game_id AS BIGINT) AS game_id, max(post_home_score) AS feed_home, max(post_away_score) AS feed_away
    FROM clean_pitches GROUP BY 1
),
tbl AS (SELECT DISTINCT game_id, home_score AS table_home, away_score AS table_away FROM games)
SELECT t.game_id, f.feed_home, f.feed_away, t.table_home, t.table_away, 'score_mismatch' AS status
FROM tbl t JOIN feed f ON f.game_id = t.game_id
WHERE NOT (t.table_home IS NOT DISTINCT FROM f.feed_home AND t.table_away IS NOT DISTINCT FROM f.feed_away)
UNION ALL
SELECT t.game_id, NULL, NULL, max(t.table_home), max(t.table_away), 'missing_in_feed'
FROM tbl t WHERE t.game_id NOT IN (SELECT game_id FROM feed) GROUP BY t.game_id
UNION ALL
SELECT f.game_id, f.feed_home, f.feed_away, NULL, NULL, 'missing_in_games'
FROM feed f WHERE f.game_id NOT IN (SELECT game_id FROM tbl WHERE game_id IS NOT NULL)
ORDER BY 1, 6
