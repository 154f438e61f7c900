-- Per game date: games, pitches and plate appearances held.
SELECT game_date,
       count(DISTINCT game_id) AS games,
       count(*) AS pitches,
       count(DISTINCT CASE WHEN at_bat_number IS NOT NULL THEN struct_pack(g := game_id, a := at_bat_number) END) AS plate_appearances
FROM clean_pitches
WHERE game_date IS NOT NULL
GROUP BY game_date
ORDER BY game_date
