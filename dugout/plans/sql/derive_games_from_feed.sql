-- One game record per game from the feed.
WITH gd AS (
    SELECT game_id, arg_min(game_date, struct_pack(n := -cnt, v := game_date)) AS game_date FROM (
        SELECT game_id, game_date, count(*) AS cnt FROM clean_pitches WHERE game_date IS NOT NULL GROUP BY 1, 2) GROUP BY 1
),
ht AS (
    SELECT game_id, arg_min(home_team, struct_pack(n := -cnt, v := home_team)) AS home_team FROM (
        SELECT game_id, home_team, count(*) AS cnt FROM clean_pitches WHERE home_team IS NOT NULL GROUP BY 1, 2) GROUP BY 1
),
awt AS (
    SELECT game_id, arg_min(away_team, struct_pack(n := -cnt, v := away_team)) AS away_team FROM (
        SELECT game_id, away_team, count(*) AS cnt FROM clean_pitches WHERE away_team IS NOT NULL GROUP BY 1, 2) GROUP BY 1
),
t AS (
    SELECT game_id, max(inning) AS inning_final, max(post_home_score) AS home_score, max(post_away_score) AS away_score,
           count(*) AS pitches, count(DISTINCT at_bat_number) AS plate_appearances
    FROM clean_pitches GROUP BY game_id
)
SELECT t.game_id, gd.game_date, ht.home_team, awt.away_team, t.inning_final,
       CAST(t.home_score AS BIGINT) AS home_score, CAST(t.away_score AS BIGINT) AS away_score,
       t.pitches, t.plate_appearances
FROM t LEFT JOIN gd USING (game_id) LEFT JOIN ht USING (game_id) LEFT JOIN awt USING (game_id)
ORDER BY t.game_id
